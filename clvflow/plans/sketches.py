"""Distinct ordering customers per month, year and to date from small stored summaries.

Each load turns its own new orders into one HyperLogLog sketch per order month and merges
them into the stored ones. Earlier orders are never read again, and a sketch takes the same
few kilobytes for a thousand customers as for a billion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.functions.columns import year_month
from clvflow.operators.cleaning import parse_order_dates
from clvflow.plans.incremental import committed_data, last_commit, load_increment
from clvflow.sources.tables import Sources, new_run_id, output_dir

# Base-2 logarithm of a sketch's registers: a standard error of about 0.8%, in 16 KB.
SKETCH_BITS = 14

SKETCH_SCHEMA = "month DATE, sketch BINARY, run INT"


def load_sketches(spark: SparkSession, target: str, raw_orders: DataFrame, until: dt.datetime | None = None) -> bool:
    """Merge the orders that arrived since the last load, up to ``until``, into the sketches at ``target``.

    Counted are valid orders with a date and a customer id. Late orders join the sketch of
    their order month. Merging a row again changes nothing. False when nothing had arrived.
    """

    def merge(pending: DataFrame, run: int) -> DataFrame:
        orders = parse_order_dates(pending.select("customer_id", "order_date", "total_amount"))
        orders = orders.filter("order_date is not null and customer_id is not null")
        new = orders.groupBy(F.trunc("order_date", "MM").alias("month")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        stored = committed_data(spark, target, SKETCH_SCHEMA).filter(F.col("run") == run - 1).drop("run")
        return stored.unionByName(new).groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))

    return load_increment(spark, target, raw_orders, merge, until)


def customers_by_month(spark: SparkSession, target: str) -> DataFrame:
    """Estimated distinct customers per month, in the twelve months up to it, and to date, from the stored sketches."""
    last, _ = last_commit(spark, target)
    sketches = committed_data(spark, target, SKETCH_SCHEMA).filter(F.col("run") == last)
    number = F.year("month") * 12 + F.month("month")
    # One row per month, so a single window holds them all.
    timeline = Window.orderBy(number)

    def estimate(sketch: F.Column) -> F.Column:
        return F.hll_sketch_estimate(sketch).cast("double")

    return sketches.select(
        year_month("month").alias("order_month"),
        estimate(F.col("sketch")).alias("approx_customers"),
        estimate(F.hll_union_agg("sketch").over(timeline.rangeBetween(-11, 0))).alias("approx_customers_12m"),
        estimate(F.hll_union_agg("sketch").over(timeline.rangeBetween(Window.unboundedPreceding, 0))).alias("approx_customers_to_date"),
    )


def month_ends(raw: DataFrame) -> list[dt.datetime | None]:
    """The last moment of every month in which rows arrived; the latest month is left open."""
    months = raw.select(F.trunc("ingested_at", "MM").alias("month")).distinct().orderBy("month")
    starts = [r[0] for r in months.collect()]
    return [dt.datetime.combine(d, dt.time()) - dt.timedelta(microseconds=1) for d in starts[1:]] + [None]


def run_monthly_customer_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One load per month of arrival, then the estimates."""
    raw = Sources(spark, source_dir).orders(keep_extra=True)
    target = output_dir(spark, "sketches", new_run_id())
    for until in month_ends(raw):
        load_sketches(spark, target, raw, until)
    return customers_by_month(spark, target)
