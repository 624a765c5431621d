"""Cleaning, conversion and report rules on small hand-built rows.

All names, emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException

from clvflow.operators import cleaning
from clvflow.operators.currency import orders_in_usd
from clvflow.plans import marts
from clvflow.sources.tables import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS

NAN = float("nan")


def customers(spark, rows):
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def rates(spark, rows):
    return spark.createDataFrame(rows, EXCHANGE_RATES)


def test_phone_digits_only(spark):
    df = customers(
        spark,
        [
            (1, "A", "a@example.com", "+1 (555) 111-2222", "2023-01-01"),
            (2, "B", "b@example.com", "555.333.4444", "2023-01-01"),
            (3, "C", "c@example.com", "555-555-5555 ext. 12", "2023-01-01"),
            (4, "D", "d@example.com", None, "2023-01-01"),
            (5, "E", "e@example.com", "n/a", "2023-01-01"),
            (6, "F", "f@example.com", "٥٥٥١٢٣٤", "2023-01-01"),
            (7, "G", "g@example.com", "５５５１２３４", "2023-01-01"),
        ],
    )
    got = {r.customer_id: r.phone for r in cleaning.normalize_phones(df).collect()}
    assert got == {1: "15551112222", 2: "5553334444", 3: "555555555512", 4: None, 5: "", 6: "٥٥٥١٢٣٤", 7: "５５５１２３４"}


def test_conversion_rules(spark):
    o = orders(
        spark,
        [
            (1, 1, "2023-01-02", 100.0, "EUR", "COMPLETED"),  # matched
            (2, 1, "2023-01-02", 100.0, None, "COMPLETED"),  # no currency
            (3, 1, "2023-01-02", 100.0, "XYZ", "COMPLETED"),  # no rate
            (4, 1, None, 100.0, "EUR", "COMPLETED"),  # undated matches the undated rate
            (5, 1, "2023-01-02 10:00:00", 100.0, "EUR", "COMPLETED"),  # misses the midnight rate
            (6, 1, "2023-01-03", 100.0, "GBP", "COMPLETED"),  # two quotes: two rows
            (7, 1, "2023-01-02", 100.0, " ", "COMPLETED"),  # blank currency falls back even if quoted
            (8, 1, "2023-01-04", 100.0, "EUR", "COMPLETED"),  # zero rate applies
            (9, 1, "2023-01-05", 100.0, "EUR", "COMPLETED"),  # NaN rate counts as missing
            (10, 1, "2023-01-02", 100.0, "eur", "COMPLETED"),  # case-sensitive
        ],
    )
    r = rates(
        spark,
        [
            ("EUR", 1.1, "2023-01-02"),
            ("EUR", 1.3, None),
            ("GBP", 1.2, "2023-01-03"),
            ("GBP", 1.25, "2023-01-03"),
            (" ", 2.0, "2023-01-02"),
            ("EUR", 0.0, "2023-01-04"),
            ("EUR", NAN, "2023-01-05"),
        ],
    )
    out = orders_in_usd(cleaning.parse_order_dates(o), cleaning.parse_rate_dates(r)).collect()
    got = sorted((row.order_id, round(row.usd_amount, 6)) for row in out)
    assert got == [
        (1, 110.0),
        (2, 100.0),
        (3, 100.0),
        (4, 130.0),
        (5, 100.0),
        (6, 120.0),
        (6, 125.0),
        (7, 100.0),
        (8, 0.0),
        (9, 100.0),
        (10, 100.0),
    ]


def test_latest_version_rules(spark):
    df = customers(
        spark,
        [
            (1, "Old", "x@example.com", "1", "2023-01-01"),
            (1, "Newer", "x@example.com", "1", "2023-06-01"),
            (1, "Undated", "x@example.com", "1", None),  # a missing date wins
            (2, "Ann", "a@example.com", "1", "2023-01-01"),
            (2, "Bob", "b@example.com", "1", "2023-01-01"),  # tie: greatest name wins
            (2, None, "c@example.com", "1", "2023-01-01"),
            (None, "N1", None, None, "2023-01-01"),
            (None, "N2", None, None, "2023-02-01"),  # NULL ids collapse to one row
            (3, "Empty date", "", "", ""),
        ],
    )
    got = {r.customer_id: (r.full_name, r.signup_date) for r in cleaning.latest_customers(df).collect()}
    assert got == {
        1: ("Undated", None),
        2: ("Bob", dt.datetime(2023, 1, 1)),
        None: ("N2", dt.datetime(2023, 2, 1)),
        3: ("Empty date", None),
    }


def test_dimension_is_idempotent_and_repartition_invariant(spark):
    rows = [(i % 7, f"N{i % 5}", None if i % 3 else " \t", f"+1-{i}", f"2023-0{1 + i % 9}-01") for i in range(60)]
    df = customers(spark, rows)
    dim = marts.dim_customers(df)
    again = marts.dim_customers(dim.withColumn("signup_date", dim.signup_date.cast("string")))
    assert sorted(dim.collect()) == sorted(again.collect())
    assert sorted(marts.dim_customers(df.repartition(5)).collect()) == sorted(dim.collect())


def test_strict_date_parsing_fails_on_junk(spark):
    df = customers(spark, [(1, "A", "a", "1", "05/01/2023")])
    with pytest.raises(PySparkException):
        cleaning.parse_signup_dates(df).collect()
    # a bad date on a dropped order never fails the fact
    o = orders(spark, [(1, 1, "TBD", 0.0, "USD", "X"), (2, 1, "2023-01-01T08:30:00", 5.0, "USD", "X")])
    assert [r.order_id for r in cleaning.parse_order_dates(o).collect()] == [2]


def test_clv_report_counts_and_rounding(spark):
    c = customers(spark, [(1, "A", "a", "1", "2023-03-15 10:00:00"), (2, "B", "b", "2", None), (None, "Z", "z", "3", "2023-01-01")])
    o = orders(
        spark,
        [
            (10, 1, "2023-04-01", 1.005, "USD", "COMPLETED"),
            (11, 1, "2023-04-02", 2.0, "USD", "CANCELLED"),
            (None, 1, "2023-04-02", 3.0, "USD", "COMPLETED"),  # adds value, not a count
            (12, 99, "2023-04-02", 7.0, "USD", "COMPLETED"),  # unknown customer
            (13, None, "2023-04-02", 7.0, "USD", "COMPLETED"),
        ],
    )
    r = rates(spark, [("USD", 1.0, "2023-04-01"), ("USD", 1.0, "2023-04-02")])
    report = marts.clv_report(marts.dim_customers(c), marts.fct_orders(o, r)).collect()
    assert [(x.customer_id, x.total_orders_placed, x.lifetime_value_usd, x.customer_cohort) for x in report] == [
        (1, 2, 6.01, "2023-03"),
        (2, 0, 0.0, None),
        (None, 0, 0.0, "2023-01"),
    ]


def test_nan_is_missing_everywhere(spark):
    o = orders(spark, [(1, 1, "2023-01-01", NAN, "USD", "X")])
    assert cleaning.valid_orders(o).count() == 0
    assert math.isnan(cleaning.rejected_orders(o).first().total_amount)
