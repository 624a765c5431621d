"""Reports from stored tables: by customer, from sketches, without personal data, and with past customer data."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from helpers import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from clvflow.plans import by_customer, customer_history, sharing, sketches
from clvflow.plans.marts import FCT_ORDERS_SQL, build_clv_report, build_dim, build_fct, clv_report
from clvflow.sources.tables import Sources


@pytest.fixture(params=["sf0.001", "odd"])
def source_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_orders_show_the_customer_known_at_their_arrival(spark, source_dir):
    got = rows_of(customer_history.run_orders_with_customer_history(spark, source_dir))
    assert got == sql_rows(duck(source_dir), customer_history.ORDERS_WITH_HISTORY_SQL)


def test_periods_match_and_the_open_ones_are_the_dimension(spark, source_dir):
    history = customer_history.customer_history(Sources(spark, source_dir).customers(keep_extra=True)).cache()
    assert rows_of(history) == sql_rows(duck(source_dir), customer_history.CUSTOMER_HISTORY_SQL)
    now = history.filter("valid_to is null").drop("valid_from", "valid_to")
    assert rows_of(now) == rows_of(build_dim(spark, source_dir).filter("customer_id is not null"))


def test_parts_by_customer_change_no_row(spark, source_dir):
    want = [tuple(r) for r in build_clv_report(spark, source_dir).collect()]
    for parts in (4, 7):
        assert [tuple(r) for r in by_customer.run_clv_report_by_customer(spark, source_dir, parts).collect()] == want
        assert rows_of(spark.table(by_customer.DIM)) == rows_of(build_dim(spark, source_dir))
        assert rows_of(spark.table(by_customer.FACT)) == rows_of(build_fct(spark, source_dir))
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {by_customer.FACT}").collect()}
        assert described["Num Buckets"] == str(parts)


def test_reports_by_customer_shuffle_nothing_before_they_are_sorted(spark, scratch):
    dim = spark.range(100).select(F.col("id").alias("customer_id"), F.lit("made up").alias("full_name"), F.lit(None).cast("timestamp_ntz").alias("signup_date"))
    fct = spark.range(1000).select(F.col("id").alias("order_id"), (F.col("id") % 100).alias("customer_id"), F.lit(1.5).alias("usd_amount"))
    folders = by_customer.publish_by_customer(spark, dim, fct, scratch, 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = clv_report(spark.table(by_customer.DIM), by_customer.read_fact(spark, folders[by_customer.FACT], 4), sort=False)
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
        assert {r.lifetime_value_usd for r in report.collect()} == {15.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    hot = fct.withColumn("customer_id", F.when(F.col("order_id") > 20, 1).otherwise(F.col("customer_id")))
    folders = by_customer.publish_by_customer(spark, dim, hot, scratch, 16)
    fact = by_customer.read_fact(spark, folders[by_customer.FACT], 16)
    assert "Bucketed: true" not in fact.groupBy("customer_id").count()._jdf.queryExecution().toString()
    assert fact.filter("customer_id = 1").count() == 980


EXACT_MONTHS = f"""
WITH f AS (SELECT DISTINCT date_trunc('month', order_date) AS month, customer_id FROM ({FCT_ORDERS_SQL}) AS fct
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL)
SELECT strftime(m.month, '%Y-%m'), count(DISTINCT f.customer_id) FILTER (f.month = m.month),
       count(DISTINCT f.customer_id) FILTER (f.month > m.month - INTERVAL 12 MONTH), count(DISTINCT f.customer_id)
FROM (SELECT DISTINCT month FROM f) AS m JOIN f ON f.month <= m.month GROUP BY m.month
"""


def test_sketches_stay_near_exact_counts_however_orders_arrive(spark, source_dir, scratch):
    exact = {r[0]: r[1:] for r in duck(source_dir).execute(EXACT_MONTHS).fetchall()}
    raw = Sources(spark, source_dir).orders(keep_extra=True)
    ends = sketches.month_ends(raw)
    for until in (ends[5], ends[5], ends[20], None):
        sketches.load_sketches(spark, scratch, raw, until)
    assert not sketches.load_sketches(spark, scratch, raw)
    got = {r[0]: r[1:] for r in sketches.customers_by_month(spark, scratch).collect()}
    assert got.keys() == exact.keys()
    for month, counts in exact.items():
        assert got[month] == pytest.approx(counts, rel=0.05)


def test_a_load_reads_only_what_arrived_since_the_last(spark, data_root, scratch):
    raw = Sources(spark, os.path.join(data_root, "sf0.001")).orders(keep_extra=True)
    middle = sketches.month_ends(raw)[10]
    assert sketches.load_sketches(spark, scratch, raw, middle)
    # Earlier rows now fail when their date is read.
    later = raw.withColumn("order_date", F.when(F.col("ingested_at") > F.lit(middle), F.col("order_date")).otherwise("unreadable"))
    assert sketches.load_sketches(spark, scratch, later)


def test_shared_report_has_the_values_but_no_ids(spark, source_dir):
    got = sharing.run_clv_report_pseudonymized(spark, source_dir)
    assert rows_of(got.drop("customer_key")) == rows_of(build_clv_report(spark, source_dir).drop("customer_id", "full_name"))


def test_customer_keys_are_keyed_hashes_and_plans_hide_the_secret(spark):
    ids = spark.createDataFrame([(1,), (-7,), (None,)], "customer_id long")
    # Secrets made up for the test.
    for secret in (b"made-up", b"long and made up " * 9):
        keyed = sharing.with_customer_key(ids, secret)
        want = {hmac.new(secret, n, hashlib.sha256).hexdigest() for n in (b"1", b"-7")} | {None}
        assert {r.customer_key for r in keyed.collect()} == want
        plan = keyed._jdf.queryExecution().toString().lower()
        padded = bytes(b ^ 0x36 for b in secret[:7])
        assert secret.decode()[:7] not in plan and padded.hex() not in plan and str(list(padded))[1:-1] not in plan
