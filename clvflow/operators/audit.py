"""Post-load audits and the stage reconciliation table.

All counts are single global aggregates, computed on the cluster with map-side
partial counts; none of them collects a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.functions.columns import count_where
from clvflow.operators.cleaning import is_valid_amount, parse_dates, parse_rate_dates
from clvflow.operators.currency import broadcast_if_small


def _rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def audit_customers(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """raw_rows, clean_rows, surplus duplicate ids (NULL counted as one id), NULL emails."""
    clean = dim.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        # struct() keeps a NULL id as a value, which count_distinct would skip
        F.count_distinct(F.struct("customer_id")).alias("_ids"),
        count_where(F.col("email").isNull()).alias("missing_emails"),
    )
    return _one_row(_rows(raw, "raw_rows"), clean).select(
        "raw_rows", "clean_rows", (F.col("clean_rows") - F.col("_ids")).alias("duplicate_ids"), "missing_emails"
    )


def audit_orders(raw: DataFrame, fct: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """raw_rows, clean_rows, non-positive amounts and missing USD amounts of the fact: NULL, and NaN unless told otherwise."""
    usd = F.col("usd_amount")
    missing = usd.isNull() | F.isnan(usd) if nan_is_missing else usd.isNull()
    clean = fct.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        count_where(F.col("total_amount") <= 0).alias("invalid_amounts"),
        count_where(missing).alias("missing_usd_amounts"),
    )
    return _one_row(_rows(raw, "raw_rows"), clean).select("raw_rows", "clean_rows", "invalid_amounts", "missing_usd_amounts")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Place one-row aggregates side by side (each is exactly one row)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed).drop("_one")


def audit_rows(customers_audit: DataFrame, orders_audit: DataFrame) -> DataFrame:
    """The two audits as (table_name, metric, value) rows."""

    def melt(df: DataFrame, table: str) -> DataFrame:
        metrics = [c for c in df.columns]
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
        return df.select(F.lit(table).alias("table_name"), F.inline(entries))

    return melt(customers_audit, "dim_customers").unionByName(melt(orders_audit, "fct_orders"))


# Stage of the batch run, and which counts go in and out.
STAGES = [
    ("extract_customers", "customers", "customers"),
    ("extract_orders", "orders", "orders"),
    ("extract_exchange_rates", "rates", "rates"),
    ("deduplicate_customers", "customers", "dim"),
    ("filter_invalid_orders", "orders", "kept"),
    ("load_dim_customers", "dim", "dim"),
    ("load_fct_orders", "kept", "fct"),
]


def extract_counts(raw_customers: DataFrame, raw_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: customers, orders, rates and kept (orders with a positive amount), from one column per source at most."""
    orders = raw_orders.agg(F.count(F.lit(1)).alias("orders"), count_where(is_valid_amount("total_amount")).alias("kept"))
    return _one_row(_rows(raw_customers, "customers"), orders, _rows(rates, "rates"))


def stage_entries(counts: DataFrame) -> DataFrame:
    """(stage, rows_in, rows_out) per stage, from one row with customers, orders, rates, kept, dim and fct."""
    entries = [
        F.struct(F.lit(s).alias("stage"), F.col(i).cast("bigint").alias("rows_in"), F.col(o).cast("bigint").alias("rows_out"))
        for s, i, o in STAGES
    ]
    return counts.select(F.inline(F.array(*entries)))


def stage_row_counts(raw_customers: DataFrame, raw_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows in and out of each stage of the batch run, without building its tables.

    The dimension has one row per customer id. An order has one fact row, or as many as
    there are rates for its currency and date. So each source is read once, for few columns.
    """
    # struct() keeps a NULL id as a value, which count_distinct would skip
    customers = raw_customers.agg(F.count(F.lit(1)).alias("customers"), F.count_distinct(F.struct("customer_id")).alias("dim"))
    valid = is_valid_amount("total_amount")
    date = F.when(valid, F.col("order_date")).alias("order_date")
    slim = parse_dates(raw_orders.select("currency", date, valid.alias("_valid")), "order_date")
    quoted = parse_rate_dates(rates).groupBy(F.col("currency").alias("_currency"), "date").agg(F.count(F.lit(1)).alias("_rates"))
    same = (F.col("currency") == F.col("_currency")) & F.col("order_date").eqNullSafe(F.col("date"))
    orders = slim.join(broadcast_if_small(quoted), same, "left").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("_valid")).alias("kept"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.coalesce("_rates", F.lit(1)))), F.lit(0)).alias("fct"),
    )
    return stage_entries(_one_row(customers, orders, _rows(rates, "rates")))
