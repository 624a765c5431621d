"""Delimited text sources and dates in a stated layout; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from clvflow.functions.columns import try_parse_timestamp
from clvflow.operators.cleaning import parse_dates
from clvflow.plans.marts import clv_report_from_text
from clvflow.sources.tables import MissingColumnError, Sources
from clvflow.sources.text_files import TextSources


def test_csv_with_header_and_day_first_dates(spark, scratch):
    Path(scratch, "exchange_rates.csv").write_text("date;currency;rate_to_usd\n31/12/2023;EUR;1.5\n;GBP;2\n")
    rates = Sources(spark, scratch, "csv", options=(("header", "true"), ("sep", ";"))).rates()
    rows = parse_dates(rates, "date", "dd/MM/yyyy").orderBy("currency").collect()
    assert [(r.currency, r.rate_to_usd, r.date) for r in rows] == [("EUR", 1.5, datetime(2023, 12, 31)), ("GBP", 2.0, None)]


def test_text_outside_the_layout_fails(spark):
    with pytest.raises(Exception, match="unparseable date"):
        parse_dates(spark.createDataFrame([("2023-12-31",)], "date string"), "date", "dd/MM/yyyy").collect()


def test_report_from_text_exports(spark, scratch):
    Path(scratch, "raw_customers.csv").write_text(
        'signup_date|phone|email|full_name|customer_id|notes\n'
        '03/04/2023 10:30:00|""||"Ann ""A|B"" \nLee "|1|x\n|1 2|""|""|2|\n05/01/2023|||\\N|3|\n'
    )
    Path(scratch, "raw_orders.csv").write_text(
        "order_id|customer_id|order_date|total_amount|currency|status\n"
        "1|1|04/03/2023|10|EUR|NEW\n2|1|2023-03-04|-1|EUR|NEW\n3|3||2.5||NEW\n4|1|04/03/2023 08:00:00|1|EUR|NEW\n"
    )
    Path(scratch, "exchange_rates.csv").write_text("date|currency|rate_to_usd\n04/03/2023|EUR|1.5\n")
    report = [tuple(r) for r in clv_report_from_text(spark, scratch, "|", "dd/MM/yyyy").collect()]
    assert report == [(1, 'Ann "A|B" \nLee ', 2, 16.0, "2023-04"), (3, "\\N", 1, 2.5, "2023-01"), (2, "", 0, 0.0, None)]


@pytest.mark.parametrize("text", ["2023-12-31", "31/12/23", "1/12/2023", "31/12/2023T10:00:00", "31/02/2023", " 31/12/2023", "31/12/2023 "])
def test_other_texts_are_no_dates_in_the_layout(spark, text):
    rows = spark.createDataFrame([(text,)], "date string")
    assert rows.select(try_parse_timestamp("date", "dd/MM/yyyy")).first()[0] is None


@pytest.mark.parametrize("layout, day", [("dd/MM/yyyy", "03/04/2023"), ("MM-dd-yyyy", "04-03-2023"), ("yyyy.MM.dd", "2023.04.03"), ("yyyy年MM月dd日", "2023年04月03日")])
def test_dates_in_any_order_of_parts(spark, layout, day):
    rows = spark.createDataFrame([(1, day), (2, f"{day} 10:20:30.5"), (3, ""), (4, None), (5, f"{day}x")], "n int, date string")
    parsed = [r[0] for r in rows.orderBy("n").select(try_parse_timestamp("date", layout)).collect()]
    assert parsed == [datetime(2023, 4, 3), datetime(2023, 4, 3, 10, 20, 30, 500_000), None, None, None]


def test_a_date_text_is_matched_once(spark):
    parsed = spark.range(1).selectExpr("cast(id AS string) AS date").select(try_parse_timestamp("date", "dd/MM/yyyy").alias("day"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1


def test_a_missing_column_fails(spark, scratch):
    Path(scratch, "exchange_rates.csv").write_text("date,currency\n04/03/2023,EUR\n")
    with pytest.raises(MissingColumnError, match="rate_to_usd"):
        TextSources(spark, scratch).rates()
