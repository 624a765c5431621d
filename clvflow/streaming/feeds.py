"""Structured Streaming over the order feed: the continuous fact load, running
totals per customer and per day, per-landing-day quality counts, and a table of
current order versions.

The feed is a folder where the shop system lands order files; each stream
reads it with the declared raw schema and keeps its progress (which files it
has consumed) and its aggregation state in a checkpoint on shared storage, so a
stopped or failed query resumes where it stopped.

Keyed results use an upsert-by-batch sink: in update mode a streaming
aggregation emits only the keys a micro-batch changed, and each batch's rows
are written to the folder ``changes/batch=<id>``, replacing what an interrupted
attempt of the same batch wrote. The current table is, per key, the row of its
latest batch. A batch is replayed with the same id and the same rows after a
restart, so every change lands exactly once, and a batch costs only the keys it
touched.

Every ``compact_every`` batches the sink also writes a snapshot
``snapshots/upto=<id>``: the current table as of that batch. Readers take the
newest complete snapshot and only the change folders after it, so reading
costs one table plus at most ``compact_every - 1`` batches however long the
stream has run, and a compaction costs one table every ``compact_every``
batches. A snapshot stopped halfway has no success marker and is ignored; the
replayed batch writes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from clvflow.functions.columns import cents, count_where, is_sql_blank, is_unicode_blank, money_beyond_sum, money_exact_sum
from clvflow.operators.versions import ORDER_COLUMNS, order_version_rank
from clvflow.plans.marts import FACT_COLUMNS, FCT_ORDERS_SQL, SQL_BLANK, fct_orders
from clvflow.sources.tables import RAW_ORDERS, child_names, path_exists

# Reference SQL (DuckDB) of what each stream holds once the whole feed has arrived.
STREAM_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(order_id) AS orders,
       CAST(round(coalesce(sum(CAST(usd_amount AS DECIMAL(28,8))), 0), 2) AS DOUBLE) AS usd_total
FROM ({FCT_ORDERS_SQL}) AS fct WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS fact_rows,
       CAST(round(coalesce(sum(CAST(usd_amount AS DECIMAL(28,8))), 0), 2) AS DOUBLE) AS usd_total
FROM ({FCT_ORDERS_SQL}) AS fct GROUP BY order_day
"""

STREAM_DQ_COUNTS_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS rows,
       count(*) FILTER (WHERE total_amount <= 0) AS invalid_amounts,
       count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS missing_amounts,
       count(*) FILTER (WHERE order_date IS NULL OR trim(order_date, ' ') = '') AS missing_dates,
       count(*) FILTER (WHERE currency IS NULL OR regexp_full_match(currency, '{SQL_BLANK}')) AS missing_currency,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_order_id
FROM raw_orders GROUP BY ingest_day
"""

ORDER_FEED = StructType([*RAW_ORDERS.fields, StructField("ingested_at", TimestampNTZType(), True)])


def order_feed(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The order files landing in ``folder``, or in folders there that match, read as a stream under the raw schema."""
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume everything present, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Continuous fact load
# ---------------------------------------------------------------------------


def start_orders_in_usd(feed: DataFrame, rates: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every arriving valid order, converted to US dollars, to a Parquet fact sink.

    The conversion is the batch fact rule applied to each micro-batch: a
    stream-static left join to the broadcast rate table. The file sink's commit
    log makes each output row land exactly once across restarts.
    """
    writer = (
        fct_orders(feed, rates)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(sink)


def read_fact_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The rows a fact sink holds, as committed by its stream."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], fct_schema())
    return spark.read.schema(fct_schema()).parquet(sink).select(*FACT_COLUMNS)


def fct_schema() -> str:
    return (
        "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DOUBLE, "
        "currency STRING, status STRING, usd_amount DOUBLE"
    )


# ---------------------------------------------------------------------------
# Upsert-by-batch sink for keyed streaming aggregates
# ---------------------------------------------------------------------------


CHANGES = "changes"
SNAPSHOTS = "snapshots"
COMPACT_EVERY = 10


def start_keyed_upserts(
    changes: DataFrame, sink: str, checkpoint: str, keys: list[str], once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Write each micro-batch's changed keys to ``sink/changes/batch=<id>`` (update
    mode), and every ``compact_every`` batches a snapshot of the current table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{CHANGES}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            current = latest_per_key(batch.sparkSession, sink, keys, batch.schema, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{sink}/{SNAPSHOTS}/upto={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in child_names(spark, folder) if n.startswith(prefix))


def latest_per_key(
    spark: SparkSession, sink: str, keys: list[str], schema: str | StructType, upto: int | None = None
) -> DataFrame:
    """Per key (NULL as one key), the row of its latest batch up to ``upto``
    (all batches when None): the newest complete snapshot plus the batches after it."""
    last = float("inf") if upto is None else upto
    snapshot = max(
        (i for i in _numbered(spark, f"{sink}/{SNAPSHOTS}", "upto=") if i <= last and path_exists(spark, f"{sink}/{SNAPSHOTS}/upto={i}/_SUCCESS")),
        default=None,
    )
    after = -1 if snapshot is None else snapshot
    batches = [i for i in _numbered(spark, f"{sink}/{CHANGES}", "batch=") if after < i <= last]
    parts = []
    if snapshot is not None:
        parts.append(spark.read.parquet(f"{sink}/{SNAPSHOTS}/upto={snapshot}").withColumn("batch", F.lit(snapshot)))
    if batches:
        base = f"{sink}/{CHANGES}"
        parts.append(spark.read.option("basePath", base).parquet(*[f"{base}/batch={i}" for i in batches]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_keyed_upserts(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The current table a keyed sink holds."""
    return latest_per_key(spark, sink, keys, schema)


# ---------------------------------------------------------------------------
# The keyed streams
# ---------------------------------------------------------------------------


def current_order_changes(feed: DataFrame) -> DataFrame:
    """Per order id, the highest-ranked version seen so far; a late older
    version does not change the state, so it emits nothing."""
    best = F.max(F.struct(order_version_rank().alias("rank"))).alias("best")
    return (
        feed.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(best)
        .select("order_id", *[F.col(f"best.rank.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])
    )


CURRENT_ORDERS_SCHEMA = (
    "order_id BIGINT, ingested_at TIMESTAMP_NTZ, status STRING, order_date STRING, currency STRING, "
    "customer_id BIGINT, total_amount DOUBLE"
)


def read_current_orders(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_upserts(spark, sink, ["order_id"], CURRENT_ORDERS_SCHEMA).select(*ORDER_COLUMNS)


def usd_parts() -> list[Column]:
    """A running US dollar total: what decimals hold exactly, and amounts beyond them."""
    return [money_exact_sum("usd_amount").alias("usd_exact"), money_beyond_sum("usd_amount").alias("usd_beyond")]


def customer_total_changes(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Running order count and exact decimal US dollar total per customer id."""
    return (
        fct_orders(feed, rates)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("orders"), *usd_parts())
    )


def read_customer_totals(spark: SparkSession, sink: str) -> DataFrame:
    state = read_keyed_upserts(spark, sink, ["customer_id"], "customer_id BIGINT, orders BIGINT, usd_exact DECIMAL(38,8), usd_beyond DOUBLE")
    return state.select("customer_id", F.col("orders").cast("bigint"), cents("usd_exact", "usd_beyond").alias("usd_total"))


def daily_revenue_changes(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Running fact rows and exact US dollar total per order day (NULL day kept).

    No watermark: a row arriving any number of days late still updates its day.
    """
    return (
        fct_orders(feed, rates)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("fact_rows"), *usd_parts())
    )


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    state = read_keyed_upserts(spark, sink, ["order_day"], "order_day DATE, fact_rows BIGINT, usd_exact DECIMAL(38,8), usd_beyond DOUBLE")
    return state.select("order_day", F.col("fact_rows").cast("bigint"), cents("usd_exact", "usd_beyond").alias("usd_total"))


DQ_COUNTS = ["rows", "invalid_amounts", "missing_amounts", "missing_dates", "missing_currency", "missing_customer", "missing_order_id"]


def dq_count_changes(feed: DataFrame) -> DataFrame:
    """Running quality counts per landing day of the feed."""
    a = F.col("total_amount")
    return feed.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(a <= 0).alias("invalid_amounts"),
        count_where(a.isNull() | F.isnan(a)).alias("missing_amounts"),
        count_where(is_sql_blank("order_date")).alias("missing_dates"),
        count_where(is_unicode_blank("currency")).alias("missing_currency"),
        count_where(F.col("customer_id").isNull()).alias("missing_customer"),
        count_where(F.col("order_id").isNull()).alias("missing_order_id"),
    )


def read_dq_counts(spark: SparkSession, sink: str) -> DataFrame:
    schema = "ingest_day DATE, " + ", ".join(f"{c} BIGINT" for c in DQ_COUNTS)
    state = read_keyed_upserts(spark, sink, ["ingest_day"], schema)
    return state.select("ingest_day", *[F.col(c).cast("bigint") for c in DQ_COUNTS])
