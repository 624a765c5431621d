"""Results worked out by hand, on rows made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from clvflow.operators.audit import audit_orders
from clvflow.operators.linking import linked_customer_groups
from clvflow.plans import marts, reports
from clvflow.sources import tables
from clvflow.streaming import jobs

FACT = "order_id long, customer_id long, order_date timestamp_ntz, total_amount double, currency string, status string, usd_amount double"


def fact(spark, *rows):
    day = lambda n: None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    return spark.createDataFrame([(o, c, day(d), 1.0, "USD", "COMPLETED", float(u)) for o, c, d, u in rows], FACT)


def test_recency_counts_to_the_last_order_of_anyone(spark):
    orders = fact(spark, (1, 7, 0, 5), (2, None, 100, 5))
    report = spark.createDataFrame([(7, "x", 1, 5.0, "2024-01")], "customer_id long, full_name string, total_orders_placed long, lifetime_value_usd double, customer_cohort string")
    assert reports.rfm_scores(report, orders).first().recency_days == 100


def test_nan_amount_is_missing(spark):
    orders = fact(spark, (1, 1, 0, "nan"), (2, 1, 0, 3))
    assert audit_orders(orders, orders).first().missing_usd_amounts == 1
    assert audit_orders(orders, orders, nan_is_missing=False).first().missing_usd_amounts == 0


@pytest.mark.parametrize("total, count, want", [("10000.00", 2_000_001, 0.0), ("0.01", 2, 0.01), ("10.00", 3, 3.33), ("-0.01", 2, -0.01)])
def test_average_is_rounded_once(spark, total, count, want):
    row = spark.sql(f"select cast('{total}' as decimal(28,8)) as v, cast({count} as bigint) as n")
    assert row.select(reports._average_cents("v", "n")).first()[0] == want


def test_an_order_delivered_twice_makes_no_gap(spark):
    flags = reports.customer_churn_flags(fact(spark, (1, 1, 0, 5), (1, 1, 0, 5), (2, 2, 0, 5), (3, 2, 10, 5)))
    got = {r.customer_id: (r.orders, r.mean_gap_days, r.at_risk) for r in flags.collect()}
    assert got == {1: (1, None, False), 2: (2, 10.0, False)}


def test_orders_on_one_day_say_nothing_about_a_usual_gap(spark):
    flags = reports.customer_churn_flags(fact(spark, (1, 1, 18, 5), (2, 1, 18, 5), (3, 2, 0, 5), (4, 2, 20, 5)))
    assert {r.customer_id: (r.mean_gap_days, r.at_risk) for r in flags.collect()} == {1: (0.0, False), 2: (20.0, False)}


def test_lifetime_value_report(spark):
    dim = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 5)), (2, "b", dt.datetime(2024, 2, 5)), (3, "c", None)],
        "customer_id long, full_name string, signup_date timestamp_ntz",
    )
    report = marts.clv_report(dim, fact(spark, (1, 1, 0, 2.5), (2, 2, 0, 4), (3, 2, 1, 4), (4, 9, 1, 50)))
    assert [tuple(r) for r in report.collect()] == [(2, "b", 2, 8.0, "2024-02"), (1, "a", 1, 2.5, "2024-01"), (3, "c", 0, 0.0, None)]


def test_a_long_chain_of_customers_is_one_group(spark):
    rows = [(i, f"m{i // 2}@example.test", f"55500{(i + 1) // 2:06d}") for i in range(1, 301)]
    got = linked_customer_groups(spark.createDataFrame(rows, "customer_id long, email string, phone string")).collect()
    assert len(got) == 300 and {(r.group_id, r.group_size) for r in got} == {(1, 300)}


def test_failed_publishing_keeps_the_earlier_table(spark, scratch):
    target = f"{scratch}/out/t"
    tables.publish_tables(spark, {"t": spark.range(3)}, {"t": target}, f"{scratch}/staging")
    # Without a new folder the second renaming fails, after the earlier table was moved aside.
    with pytest.raises((OSError, Py4JJavaError)):
        tables.swap_in(spark, f"{scratch}/out/never-written", target, "made-up-run")
    assert spark.read.parquet(target).count() == 3


def test_streams_read_a_folder_of_part_files(spark, data_root, scratch):
    source = tables.Sources(spark, f"{data_root}/sf0.001")
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_orders.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/raw_orders.parquet")
    source.rates().write.parquet(f"{scratch}/exchange_rates.parquet")
    counted = jobs.run_streaming_dq_counts(spark, scratch).collect()
    assert sum(r["orders" if "orders" in r else 1] for r in counted) == raw.count()
    assert jobs.run_streaming_orders_in_usd(spark, scratch).count() == marts.fct_orders(source.orders(), source.rates()).count()


def test_an_infinite_amount_makes_its_totals_infinite(spark):
    orders = fact(spark, (1, 1, 0, "inf"), (2, 1, 0, 3), (3, 2, 0, 1e25), (4, 3, 0, 0.125), (5, 3, 0, "nan"))
    dim = spark.createDataFrame([(i, "x", dt.datetime(2024, 1, 5)) for i in (1, 2, 3)], "customer_id long, full_name string, signup_date timestamp_ntz")
    report = marts.clv_report(dim, orders)
    assert {r.customer_id: r.lifetime_value_usd for r in report.collect()} == {1: float("inf"), 2: 1e25, 3: 0.13}
    summary = reports.cohort_summary(report).first()
    assert summary.lifetime_value_usd == summary.avg_lifetime_value_usd == float("inf")
    assert reports.cohort_revenue_matrix(dim, orders).first().usd_total == float("inf")
