"""The batch run and the sinks: round trip, rerun, failure before publishing,
missing columns, and the shape of the physical plans.

All names, emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import rows_of
from pyspark.errors import PySparkException

from clvflow.plans import job, marts, reports
from clvflow.sources.tables import MissingColumnError, Sources, publish_tables, read_table


def write_sources(spark, folder, customers, orders, rates):
    spark.createDataFrame(customers, "customer_id BIGINT, full_name STRING, email STRING, phone STRING, signup_date STRING, ingested_at TIMESTAMP_NTZ").write.parquet(f"{folder}/raw_customers.parquet")
    spark.createDataFrame(orders, "order_id BIGINT, customer_id BIGINT, order_date STRING, total_amount DOUBLE, currency STRING, status STRING, ingested_at TIMESTAMP_NTZ").write.parquet(f"{folder}/raw_orders.parquet")
    spark.createDataFrame(rates, "currency STRING, rate_to_usd DOUBLE, date STRING").write.parquet(f"{folder}/exchange_rates.parquet")


T = dt.datetime(2024, 1, 1)


def test_etl_job_publishes_audits_and_reruns(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    targets = {"dim_customers": f"{scratch}/dim", "fct_orders": f"{scratch}/fct"}
    audits = {(r.table_name, r.metric): r.value for r in job.etl_job(spark, src, targets, f"{scratch}/staging").collect()}
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    assert audits[("dim_customers", "clean_rows")] == dim.count()
    assert audits[("fct_orders", "clean_rows")] == fct.count()
    assert audits[("fct_orders", "raw_rows")] == src.orders().count()
    first = rows_of(read_table(spark, targets["fct_orders"]))
    job.etl_job(spark, src, targets, f"{scratch}/staging").collect()
    assert rows_of(read_table(spark, targets["fct_orders"])) == first == rows_of(fct)
    stored = read_table(spark, targets["dim_customers"])
    assert [f.dataType.simpleString() for f in stored.schema.fields] == ["bigint", "string", "string", "string", "timestamp_ntz"]


def test_failed_run_leaves_published_tables_intact(spark, scratch):
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    customers = [(1, "Ann", "a@example.com", "555-0100", "2023-01-01", T)]
    rates = [("EUR", 1.1, "2023-02-01")]
    write_sources(spark, good, customers, [(10, 1, "2023-02-01", 5.0, "EUR", "COMPLETED", T)], rates)
    # a positive order with a date in a layout that is not ISO: the run must fail
    write_sources(spark, bad, customers + [(2, "Bob", None, None, "2023-03-01", T)], [(11, 2, "01/03/2023", 7.0, "EUR", "COMPLETED", T)], rates)
    targets = {"dim_customers": f"{scratch}/dim", "fct_orders": f"{scratch}/fct"}
    job.etl_job(spark, Sources(spark, good), targets, f"{scratch}/staging").collect()
    before_dim, before_fct = rows_of(read_table(spark, targets["dim_customers"])), rows_of(read_table(spark, targets["fct_orders"]))
    with pytest.raises(PySparkException):
        job.etl_job(spark, Sources(spark, bad), targets, f"{scratch}/staging").collect()
    assert rows_of(read_table(spark, targets["dim_customers"])) == before_dim
    assert rows_of(read_table(spark, targets["fct_orders"])) == before_fct


def test_missing_column_fails_before_reading(spark, scratch):
    spark.createDataFrame([(1, "A")], "customer_id BIGINT, full_name STRING").write.parquet(f"{scratch}/raw_customers.parquet")
    with pytest.raises(MissingColumnError):
        Sources(spark, scratch).customers()


def test_publish_replaces_schema(spark, scratch):
    target = f"{scratch}/t"
    publish_tables(spark, {"t": spark.createDataFrame([(1, "x")], "a INT, b STRING")}, {"t": target}, f"{scratch}/staging")
    publish_tables(spark, {"t": spark.createDataFrame([(2.5,)], "c DOUBLE")}, {"t": target}, f"{scratch}/staging")
    assert read_table(spark, target).collect() == [(2.5,)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_broadcast_rates(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    frames = [dim, fct, marts.clv_report(dim, fct), reports.orders_with_customers(dim, fct), reports.cohort_retention(dim, fct)]
    for df in frames:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    fct_plan = plan_of(fct)
    assert "BroadcastHashJoin" in fct_plan or "BroadcastExchange" in fct_plan
    # the amount filter reaches the Parquet scan
    assert "GreaterThan(total_amount,0.0)" in fct_plan
