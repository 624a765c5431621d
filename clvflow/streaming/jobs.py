"""The streams run over a source folder, each to the end of what has landed.

Every stream keeps its checkpoint and sink under the session's shared
checkpoint folder, one place per source location, so running a stream again
resumes from its checkpoint: it consumes only files that landed since and
returns the same table when nothing new arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvflow.plans.incremental import source_key
from clvflow.sources.tables import Sources, output_dir
from clvflow.streaming import feeds

# The order files of a source folder: single files or folders of part files.
ORDER_FILES = "raw_orders*.parquet"


def _places(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = output_dir(spark, "streams", source_key(source_dir), name)
    return f"{base}/sink", f"{base}/checkpoint"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.order_feed(spark, source_dir, ORDER_FILES)


def run_streaming_orders_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _places(spark, source_dir, "fct_orders")
    rates = Sources(spark, source_dir).rates()
    feeds.run_to_end(feeds.start_orders_in_usd(_feed(spark, source_dir), rates, sink, checkpoint))
    return feeds.read_fact_sink(spark, sink)


def run_streaming_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _places(spark, source_dir, "current_orders")
    changes = feeds.current_order_changes(_feed(spark, source_dir))
    feeds.run_to_end(feeds.start_keyed_upserts(changes, sink, checkpoint, ["order_id"]))
    return feeds.read_current_orders(spark, sink)


def run_streaming_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _places(spark, source_dir, "customer_totals")
    rates = Sources(spark, source_dir).rates()
    changes = feeds.customer_total_changes(_feed(spark, source_dir), rates)
    feeds.run_to_end(feeds.start_keyed_upserts(changes, sink, checkpoint, ["customer_id"]))
    return feeds.read_customer_totals(spark, sink)


def run_streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _places(spark, source_dir, "daily_revenue")
    rates = Sources(spark, source_dir).rates()
    changes = feeds.daily_revenue_changes(_feed(spark, source_dir), rates)
    feeds.run_to_end(feeds.start_keyed_upserts(changes, sink, checkpoint, ["order_day"]))
    return feeds.read_daily_revenue(spark, sink)


def run_streaming_dq_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _places(spark, source_dir, "dq_counts")
    changes = feeds.dq_count_changes(_feed(spark, source_dir))
    feeds.run_to_end(feeds.start_keyed_upserts(changes, sink, checkpoint, ["ingest_day"]))
    return feeds.read_dq_counts(spark, sink)
