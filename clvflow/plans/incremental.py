"""Incremental loads of the star schema, and the backfill of a date range.

Runs consume the raw sources in arrival order (``ingested_at``). Each run takes
the rows above the high-water mark of the last committed run, up to an
optional bound, and commits in two steps:

1. its output is written to a folder named by its run number (``run=<n>``),
   replacing whatever an interrupted attempt of the same run left there;
2. a one-row progress record ``run=<n>`` with the new high-water mark is
   written beside it.

Readers only see output folders whose run number has a progress record, so a
run stopped between the steps is invisible and the next run redoes it under the
same number: no row is lost or written twice. All locations are on shared
storage, so the loads survive lost executors and restarts of the application.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.operators.cleaning import default_emails, latest_customers, normalize_phones
from clvflow.plans.marts import DIM_COLUMNS, FACT_COLUMNS, FCT_ORDERS_SQL, fct_orders
from clvflow.sources.tables import Sources, new_run_id, output_dir, path_exists, remove_own_dir, swap_in

PROGRESS = "progress"
DATA = "data"


def source_key(source_dir: str) -> str:
    """Short stable name of a source location, so each source has its own state."""
    return hashlib.sha1(source_dir.encode()).hexdigest()[:12]


def committed_runs(spark: SparkSession, target: str) -> DataFrame | None:
    """(run, high_water) of every committed run, or None before the first commit."""
    path = f"{target}/{PROGRESS}"
    if not path_exists(spark, path):
        return None
    # stated, not inferred: a first record that was interrupted leaves a folder without files
    return spark.read.schema("high_water TIMESTAMP_NTZ, run INT").parquet(path)


def last_commit(spark: SparkSession, target: str) -> tuple[int, dt.datetime | None]:
    """Number and high-water mark of the last committed run (0 and None before any)."""
    runs = committed_runs(spark, target)
    if runs is None:
        return 0, None
    row = runs.agg(F.max("run").alias("run"), F.max_by("high_water", "run").alias("hw")).first()
    return (row["run"] or 0), row["hw"]


def pending_rows(raw: DataFrame, high_water: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Rows above the high-water mark and at or below ``until``. Equal arrival
    times always fall on the same side of both bounds, so they load together."""
    cond = F.lit(True)
    if high_water is not None:
        cond = cond & (F.col("ingested_at") > F.lit(high_water))
    if until is not None:
        cond = cond & (F.col("ingested_at") <= F.lit(until))
    return raw.filter(cond)


def commit_run(spark: SparkSession, target: str, run: int, high_water: dt.datetime) -> None:
    record = spark.createDataFrame([(run, high_water)], "run INT, high_water TIMESTAMP_NTZ")
    record.drop("run").write.mode("overwrite").parquet(f"{target}/{PROGRESS}/run={run}")


def committed_data(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Output of committed runs only; folders of interrupted attempts are skipped."""
    last, _ = last_commit(spark, target)
    if last == 0 or not path_exists(spark, f"{target}/{DATA}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/{DATA}").filter(F.col("run") <= last)


def load_increment(
    spark: SparkSession,
    target: str,
    raw: DataFrame,
    build,
    until: dt.datetime | None = None,
) -> bool:
    """One run: transform the pending rows with ``build(pending, run)`` and commit.

    ``run`` is the number this run commits under; ``build`` may read the output
    of run ``run - 1``. Returns False when no row was pending.
    """
    last, high_water = last_commit(spark, target)
    # reads one column; as the upper bound it keeps later arrivals out of this run
    top = pending_rows(raw, high_water, until).agg(F.max("ingested_at")).first()[0]
    if top is None:
        return False
    run = last + 1
    out = build(pending_rows(raw, high_water, top), run)
    out.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(f"{target}/{DATA}/run={run}")
    commit_run(spark, target, run, top)
    return True


# ---------------------------------------------------------------------------
# Fact: append-only
# ---------------------------------------------------------------------------

FACT_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DOUBLE, "
    "currency STRING, status STRING, usd_amount DOUBLE, run INT"
)


def incremental_fct_orders(
    spark: SparkSession, target: str, raw_orders: DataFrame, rates: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    """Append the fact rows of the orders that arrived since the last run; return the written fact."""
    load_increment(spark, target, raw_orders, lambda pending, run: fct_orders(pending, rates), until)
    return committed_data(spark, target, FACT_SCHEMA).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Dimension: merge by customer id
# ---------------------------------------------------------------------------

VERSION_SCHEMA = (
    "customer_id BIGINT, full_name STRING, email STRING, phone STRING, signup_date TIMESTAMP_NTZ, run INT"
)


def upsert_dim_customers(
    spark: SparkSession, target: str, raw_customers: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    """Merge newly arrived customer versions into the stored dimension; return it.

    The store keeps each id's winning version with its raw values, so a later
    run compares new versions against raw text, not cleaned text. Each run
    writes a new snapshot: the winners of (previous snapshot + new rows),
    chosen by the same max-of-struct rule as the full dimension.
    """

    def merge(pending: DataFrame, run: int) -> DataFrame:
        new = pending.select(*DIM_COLUMNS)
        previous = committed_data(spark, target, VERSION_SCHEMA).filter(F.col("run") == run - 1).drop("run")
        # the stored snapshot already holds parsed dates; render them as ISO text
        # so both sides go through the same strict parse
        previous = previous.withColumn("signup_date", F.date_format("signup_date", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        return latest_customers(previous.unionByName(new))

    load_increment(spark, target, raw_customers, merge, until)
    last, _ = last_commit(spark, target)
    snapshot = committed_data(spark, target, VERSION_SCHEMA).filter(F.col("run") == last).drop("run")
    return snapshot.select(*DIM_COLUMNS).transform(normalize_phones).transform(default_emails)


# Reference SQL (DuckDB) of the fact stored by day.
FCT_ORDERS_BY_DAY_SQL = f"SELECT *, CAST(order_date AS DATE) AS order_day FROM ({FCT_ORDERS_SQL}) AS fct"


# ---------------------------------------------------------------------------
# Backfill of an order-date range
# ---------------------------------------------------------------------------


DAY = "order_day"


def by_day(fct: DataFrame) -> DataFrame:
    """``fct`` with its order day, dealt so that a day's rows meet in few tasks.

    The rebalance hint lets adaptive execution split large days and merge small
    ones, so the number of files follows the days and their size.
    """
    return fct.withColumn(DAY, F.to_date("order_date")).hint("rebalance", F.col(DAY))


def publish_fct_by_day(spark: SparkSession, fct: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with ``fct`` stored in one folder per order day
    (``order_day=<date>``; undated rows in the default partition), and read it back.

    The rows are written beside ``target`` and renamed into place, so a folder
    there always holds a complete fact.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    run_id = new_run_id()
    incoming = f"{parent}/_incoming-{run_id}-{name}"
    by_day(fct).write.partitionBy(DAY).parquet(incoming)
    swap_in(spark, incoming, target, run_id)
    return read_fct_by_day(spark, target)


def read_fct_by_day(spark: SparkSession, target: str, keep_day: bool = False) -> DataFrame:
    """The stored fact; with ``keep_day`` also the day that each row is stored under, which prunes folders."""
    rows = spark.read.parquet(target)
    # Without any dated row, the folders' names tell no type.
    return rows.select(*FACT_COLUMNS, *[F.col(DAY).cast("date").alias(DAY)] * keep_day)


def backfill_fct_orders(
    spark: SparkSession,
    target: str,
    raw_orders: DataFrame,
    rates: DataFrame,
    start_day: dt.date,
    end_day: dt.date,
    staging_root: str,
) -> DataFrame:
    """Replace the fact rows whose order day lies in [start_day, end_day] by the
    rows the current raw tables give for that range; keep all other rows.

    ``target`` is a fact stored by :func:`publish_fct_by_day`. Only the day
    folders inside the range are rewritten (dynamic partition overwrite), so the
    cost follows the range, not the table. The new rows are staged first: a
    failure while computing them (a corrupt date, a lost job) leaves the target
    untouched. Days of the range that keep no rows are overwritten with an empty
    set. Undated rows lie outside every range. A rerun writes the same rows.
    """
    inside = F.to_date("order_date").between(F.lit(start_day), F.lit(end_day))
    run = f"{staging_root.rstrip('/')}/{new_run_id()}"
    try:
        fct_orders(raw_orders, rates).filter(inside).withColumn(DAY, F.to_date("order_date")).write.parquet(run)
        staged = spark.read.parquet(run)
        # the range's days now stored, found from the folder listing (partition pruning)
        stored = spark.read.parquet(target).filter(F.col(DAY).between(F.lit(start_day), F.lit(end_day))).select(DAY).distinct()
        emptied = [r[0] for r in stored.join(staged.select(DAY).distinct(), DAY, "left_anti").collect()]
        (
            by_day(staged).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(target)
        )
        empty = spark.createDataFrame([], staged.drop(DAY).schema)
        for d in emptied:
            empty.write.mode("overwrite").parquet(f"{target}/{DAY}={d.isoformat()}")
    finally:
        remove_own_dir(spark, run)
    return read_fct_by_day(spark, target)


# ---------------------------------------------------------------------------
# Runs over a source folder
# ---------------------------------------------------------------------------


def arrival_bounds(raw: DataFrame, runs: int) -> list[dt.datetime | None]:
    """Upper arrival bounds that split ``raw`` into about ``runs`` loads; the last is open."""
    probes = [i / runs for i in range(1, runs)]
    cuts = raw.agg(F.percentile_approx("ingested_at", probes, 1000)).first()[0] or []
    return sorted(set(cuts)) + [None]


def run_incremental_fct_orders(spark: SparkSession, source_dir: str, runs: int = 3) -> DataFrame:
    src = Sources(spark, source_dir)
    raw = src.orders(keep_extra=True)
    target = output_dir(spark, "incremental", source_key(source_dir), "fct_orders")
    rates = src.rates()
    for until in arrival_bounds(raw, runs):
        incremental_fct_orders(spark, target, raw, rates, until)
    return committed_data(spark, target, FACT_SCHEMA).select(*FACT_COLUMNS)


def run_upsert_dim_customers(spark: SparkSession, source_dir: str, runs: int = 3) -> DataFrame:
    raw = Sources(spark, source_dir).customers(keep_extra=True)
    target = output_dir(spark, "incremental", source_key(source_dir), "dim_customers")
    out = None
    for until in arrival_bounds(raw, runs):
        out = upsert_dim_customers(spark, target, raw, until)
    return out


def run_backfill_fct_orders(
    spark: SparkSession, source_dir: str, start_day: dt.date = dt.date(2023, 11, 1), end_day: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Publish the fact once (the earlier run), then backfill a two-month range."""
    src = Sources(spark, source_dir)
    target = output_dir(spark, "backfill", source_key(source_dir), "fct_orders")
    staging = output_dir(spark, "staging")
    if not path_exists(spark, target):
        publish_fct_by_day(spark, fct_orders(src.orders(), src.rates()), target)
    return backfill_fct_orders(spark, target, src.orders(), src.rates(), start_day, end_day, staging)


def run_fct_orders_by_day(
    spark: SparkSession, source_dir: str, start_day: dt.date = dt.date(2023, 11, 1), end_day: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Store the fact by order day, rebuild a range of days in place, and read it all back."""
    src = Sources(spark, source_dir)
    target = output_dir(spark, "by_day", new_run_id(), "fct_orders")
    publish_fct_by_day(spark, fct_orders(src.orders(), src.rates()), target)
    backfill_fct_orders(spark, target, src.orders(), src.rates(), start_day, end_day, output_dir(spark, "staging"))
    return read_fct_by_day(spark, target, keep_day=True)
