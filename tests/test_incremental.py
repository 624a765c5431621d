"""Incremental loads and the backfill: any split into runs, an interrupted run
and a rerun must give the whole-table result."""

from __future__ import annotations

import datetime as dt
import os

from helpers import rows_of
from pyspark.sql import functions as F

from clvflow.plans import incremental, marts
from clvflow.sources.tables import Sources


def cut_points(raw, n):
    times = sorted({r[0] for r in raw.select("ingested_at").distinct().collect()})
    return [times[len(times) * i // n] for i in range(1, n)] + [None]


def test_incremental_fact_over_several_runs_with_an_interruption(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    raw, rates = src.orders(keep_extra=True), src.rates()
    target = os.path.join(scratch, "fct")
    bounds = cut_points(raw, 4)
    incremental.incremental_fct_orders(spark, target, raw, rates, bounds[0])
    # an attempt of run 2 wrote its rows but stopped before committing
    last, hw = incremental.last_commit(spark, target)
    pending = incremental.pending_rows(raw, hw, bounds[1])
    marts.fct_orders(pending, rates).withColumn("run", F.lit(last + 1)).write.parquet(f"{target}/data/run={last + 1}")
    assert rows_of(incremental.committed_data(spark, target, incremental.FACT_SCHEMA).select(*marts.FACT_COLUMNS)) == rows_of(
        marts.fct_orders(incremental.pending_rows(raw, None, bounds[0]), rates)
    )
    for until in bounds[1:]:
        incremental.incremental_fct_orders(spark, target, raw, rates, until)
    out = incremental.incremental_fct_orders(spark, target, raw, rates)  # nothing new
    assert rows_of(out) == rows_of(marts.fct_orders(raw, rates))


def test_upsert_dimension_equals_full_dimension(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        raw = Sources(spark, os.path.join(data_root, folder)).customers(keep_extra=True)
        target = os.path.join(scratch, folder)
        for until in cut_points(raw, 3):
            out = incremental.upsert_dim_customers(spark, target, raw, until)
        assert rows_of(out) == rows_of(marts.dim_customers(raw))


def test_backfill_replaces_only_the_range(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    raw, rates = src.orders(), src.rates()
    target, staging = os.path.join(scratch, "fct"), os.path.join(scratch, "staging")
    # the earlier table was built with every rate doubled
    doubled = rates.withColumn("rate_to_usd", F.col("rate_to_usd") * 2)
    incremental.publish_fct_by_day(spark, marts.fct_orders(raw, doubled), target)
    start, end = dt.date(2023, 3, 1), dt.date(2023, 5, 31)
    out = rows_of(incremental.backfill_fct_orders(spark, target, raw, rates, start, end, staging))
    again = rows_of(incremental.backfill_fct_orders(spark, target, raw, rates, start, end, staging))
    inside = F.to_date("order_date").between(F.lit(start), F.lit(end))
    want_in = marts.fct_orders(raw, rates).filter(inside)
    want_out = marts.fct_orders(raw, doubled).filter(F.col("order_date").isNull() | ~inside)
    assert out == rows_of(want_in.unionByName(want_out))
    assert again == out


def test_backfill_empties_days_that_lose_all_rows(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    raw, rates = src.orders(), src.rates()
    target, staging = os.path.join(scratch, "fct"), os.path.join(scratch, "staging")
    incremental.publish_fct_by_day(spark, marts.fct_orders(raw, rates), target)
    start, end = dt.date(2023, 6, 1), dt.date(2023, 6, 30)
    # the corrected source no longer holds any June 2023 order
    june = F.col("order_date").startswith("2023-06")
    out = rows_of(incremental.backfill_fct_orders(spark, target, raw.filter(~june | F.col("order_date").isNull()), rates, start, end, staging))
    inside = F.to_date("order_date").between(F.lit(start), F.lit(end))
    want = marts.fct_orders(raw, rates).filter(F.col("order_date").isNull() | ~inside)
    assert out == rows_of(want)


def test_load_starts_after_its_first_progress_record_was_interrupted(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    raw, rates = src.orders(keep_extra=True), src.rates()
    target = os.path.join(scratch, "fct")
    os.makedirs(f"{target}/progress/run=1/_temporary/0")
    out = incremental.incremental_fct_orders(spark, target, raw, rates)
    assert rows_of(out) == rows_of(marts.fct_orders(raw, rates))


def test_files_follow_the_days_not_the_tasks(spark, data_root, scratch):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    fct = marts.fct_orders(src.orders(), src.rates()).repartition(16)
    target = os.path.join(scratch, "fct")
    incremental.publish_fct_by_day(spark, fct, target)
    days = [d for d in os.listdir(target) if d.startswith("order_day=")]
    files = [f for d in days for f in os.listdir(f"{target}/{d}") if f.endswith(".parquet")]
    assert len(files) <= len(days) + 8
