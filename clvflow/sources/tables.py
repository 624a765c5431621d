"""Raw sources, their declared schemas, and the published tables.

A source is named by a location (a folder or file readable by ``spark.read``)
or by a catalog table name. Reads declare the columns the job needs, fail when
one is absent, and cast to the declared types; other stored columns pass only
where a check asks for the whole row.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

RAW_CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType(), True),
        StructField("full_name", StringType(), True),
        StructField("email", StringType(), True),
        StructField("phone", StringType(), True),
        StructField("signup_date", StringType(), True),
    ]
)

RAW_ORDERS = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("customer_id", LongType(), True),
        StructField("order_date", StringType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("currency", StringType(), True),
        StructField("status", StringType(), True),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("currency", StringType(), True),
        StructField("rate_to_usd", DoubleType(), True),
        StructField("date", StringType(), True),
    ]
)

RATE_QUOTES = StructType(
    [
        *EXCHANGE_RATES.fields,
        StructField("source", StringType(), True),
        StructField("quoted_at", TimestampNTZType(), True),
    ]
)

CUSTOMER_EVENTS = StructType(
    [
        StructField("event_type", StringType(), True),
        StructField("customer_id", LongType(), True),
        StructField("merged_into", LongType(), True),
        StructField("event_at", TimestampNTZType(), True),
    ]
)

# Reference SQL (DuckDB) of the scans: every row as delivered, declared columns only.
SCAN_CUSTOMERS_SQL = "SELECT customer_id, full_name, email, phone, signup_date FROM raw_customers"
SCAN_ORDERS_SQL = "SELECT order_id, customer_id, order_date, total_amount, currency, status FROM raw_orders"
SCAN_EXCHANGE_RATES_SQL = "SELECT currency, rate_to_usd, date FROM exchange_rates"

# Names of the three sources inside a source folder.
SOURCE_NAMES = ("raw_customers", "raw_orders", "exchange_rates")


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: StructType, source: str = "source", keep_extra: bool = False) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Fails before any row is read when a declared column is absent. With
    ``keep_extra`` the stored columns outside the schema follow, unchanged.
    """
    stored = {f.name: f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    cols = [
        F.col(f.name) if stored[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    if keep_extra:
        declared = set(schema.fieldNames())
        cols += [F.col(n) for n in df.columns if n not in declared]
    return df.select(*cols)


@dataclass(frozen=True)
class Sources:
    """Where the three raw sources live.

    ``root`` is a folder holding ``<name>.parquet`` (file or folder) per source;
    ``tables`` may instead map a source name to a catalog table name. For other
    formats, name ``fmt`` and the reader's ``options``, such as (("header", "true"),).
    """

    spark: SparkSession
    root: str | None = None
    fmt: str = "parquet"
    tables: tuple[tuple[str, str], ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    def stored(self, name: str) -> DataFrame:
        """The source exactly as stored, every column."""
        catalog = dict(self.tables)
        if name in catalog:
            return self.spark.table(catalog[name])
        if self.root is None:
            raise ValueError(f"no location given for source {name}")
        return self.spark.read.format(self.fmt).options(**dict(self.options)).load(os.path.join(self.root, f"{name}.{self.fmt}"))

    def customers(self, keep_extra: bool = False) -> DataFrame:
        return conform(self.stored("raw_customers"), RAW_CUSTOMERS, "raw_customers", keep_extra)

    def orders(self, keep_extra: bool = False) -> DataFrame:
        return conform(self.stored("raw_orders"), RAW_ORDERS, "raw_orders", keep_extra)

    def rates(self) -> DataFrame:
        return conform(self.stored("exchange_rates"), EXCHANGE_RATES, "exchange_rates")

    def quotes(self) -> DataFrame:
        """Every published rate with its source and time, corrections included."""
        return conform(self.stored("rate_quotes"), RATE_QUOTES, "rate_quotes")

    def customer_events(self) -> DataFrame:
        """Recorded account merges and deletion requests."""
        return conform(self.stored("customer_events"), CUSTOMER_EVENTS, "customer_events")


@dataclass(frozen=True)
class ArrivedSources(Sources):
    """The sources as they were at a past moment: rows that had arrived ``before`` it, where a source tells."""

    before: dt.datetime | None = None

    def stored(self, name: str) -> DataFrame:
        rows = super().stored(name)
        if self.before is None or "ingested_at" not in rows.columns:
            return rows
        return rows.filter(F.col("ingested_at") < F.lit(self.before))


def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row under the declared five-column schema."""
    return Sources(spark, source_dir).customers()


def scan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row under the declared six-column schema."""
    return Sources(spark, source_dir).orders()


def scan_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exchange-rate row under the declared three-column schema."""
    return Sources(spark, source_dir).rates()


# ---------------------------------------------------------------------------
# Shared storage for outputs, staging and streaming state
# ---------------------------------------------------------------------------


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs, staging copies and stream checkpoints go there, so every executor
    sees them and they outlive a lost executor. When the session names no
    checkpoint folder, one is made inside the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster also keeps on shared storage.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


# Version of the layout of outputs, progress records and stream checkpoints.
# A release that changes what a stream or incremental load keeps raises it, so
# new state starts fresh instead of being restored from an incompatible layout.
LAYOUT_VERSION = "layout-4"


def output_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "clvflow", LAYOUT_VERSION, *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory()]


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging copies only)."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace the target's rows and schema. A name without '/' is a catalog table."""
    writer = df.write.mode("overwrite").format(fmt)
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    if "/" in target or ":" in target:
        return spark.read.format(fmt).load(target)
    return spark.table(target)


def swap_in(spark: SparkSession, new: str, target: str, run_id: str) -> None:
    """Put the folder ``new`` in the place of ``target`` by renaming; the old one stays beside it.

    When the new folder can't take the place, the old one goes back.
    """
    fs, place = _hadoop_path(spark, target)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside = jvm_path(place.getParent(), f"_replaced-{run_id}-{place.getName()}")
    had = fs.exists(place)
    if had and not fs.rename(place, aside):
        raise OSError(f"could not move {target} aside")
    moved = False
    try:
        moved = fs.rename(jvm_path(new), place)
    finally:
        if had and not moved:
            fs.rename(aside, place)
    if not moved:
        raise OSError(f"could not publish {target}; the new rows are in {new}")


def add_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` as the new folder ``folder``, whole or not at all; False when the folder is there already."""
    spark = df.sparkSession
    fs, place = _hadoop_path(spark, folder)
    if fs.exists(place):
        return False
    parent, _, last = folder.rpartition("/")
    incoming = f"{parent}/_incoming-{new_run_id()}-{last}"
    df.write.parquet(incoming)
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(incoming), place):
        raise OSError(f"could not add {folder}; the new rows are in {incoming}")
    return True


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], targets: dict[str, str], staging_root: str) -> None:
    """Write every table once, then put the new ones in place; nothing is replaced unless all were written.

    Folder targets are written beside their place and renamed into it; the folder
    replaced stays beside it as ``_replaced-<run>-<name>`` for a retention job to
    remove. Catalog tables are written to staging and then loaded; the staging
    copy goes only after that succeeded.
    """
    run_id = new_run_id()
    run = f"{staging_root.rstrip('/')}/{run_id}"
    staged = {}
    for name, df in tables.items():
        target = targets[name].rstrip("/")
        folder = "/" in target or ":" in target
        parent, _, last = target.rpartition("/")
        staged[name] = f"{parent}/_incoming-{run_id}-{last}" if folder else f"{run}/{name}"
        df.write.parquet(staged[name])
    for name in tables:
        target = targets[name].rstrip("/")
        if "/" in target or ":" in target:
            swap_in(spark, staged[name], target, run_id)
        else:
            write_table(spark.read.parquet(staged[name]), target)
    remove_own_dir(spark, run)
