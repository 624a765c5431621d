"""Streams over an order feed that lands in several files, with stops and restarts.

After every file has been consumed, across restarts, each stream's table must
equal the batch result over the whole raw table.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from clvflow.plans import marts, reports
from clvflow.sources.tables import Sources
from clvflow.streaming import feeds
from clvflow.operators.versions import current_orders


@pytest.fixture()
def landing(data_root, scratch):
    """The smallest raw order table cut into three files by arrival time; the
    first file is landed now, the others are returned to land later."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "raw_orders.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)

    def land(i):
        pq.write_table(parts[i], os.path.join(folder, f"raw_orders-{i}.parquet"))

    land(0)
    return folder, land


def test_fact_stream_is_exactly_once_across_restarts(spark, data_root, landing, scratch):
    folder, land = landing
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    sink, checkpoint = os.path.join(scratch, "fct"), os.path.join(scratch, "ck")

    def run():
        feeds.run_to_end(feeds.start_orders_in_usd(feeds.order_feed(spark, folder, max_files_per_trigger=1), src.rates(), sink, checkpoint))

    run()
    first = feeds.read_fact_sink(spark, sink).count()
    land(1)
    land(2)
    run()
    run()  # nothing new: a restart must not repeat rows
    got = rows_of(feeds.read_fact_sink(spark, sink))
    want = rows_of(marts.fct_orders(src.orders(), src.rates()))
    assert 0 < first < len(want)
    assert got == want


def test_keyed_streams_equal_batch_results(spark, data_root, landing, scratch):
    folder, land = landing
    src = Sources(spark, os.path.join(data_root, "sf0.001"))

    def run_all():
        feed = feeds.order_feed(spark, folder, max_files_per_trigger=1)
        for name, changes, keys in [
            ("cur", feeds.current_order_changes(feed), ["order_id"]),
            ("cust", feeds.customer_total_changes(feed, src.rates()), ["customer_id"]),
            ("day", feeds.daily_revenue_changes(feed, src.rates()), ["order_day"]),
            ("dq", feeds.dq_count_changes(feed), ["ingest_day"]),
        ]:
            sink, ck = os.path.join(scratch, name), os.path.join(scratch, name + "_ck")
            # a snapshot after every second batch: batch 2 is read on top of the snapshot of batches 0-1
            feeds.run_to_end(feeds.start_keyed_upserts(changes, sink, ck, keys, compact_every=2))

    run_all()
    land(1)
    run_all()
    land(2)
    run_all()

    assert rows_of(feeds.read_current_orders(spark, os.path.join(scratch, "cur"))) == rows_of(current_orders(src.orders(keep_extra=True)))

    fct = marts.fct_orders(src.orders(), src.rates())
    span = reports.customer_order_span(fct).select("customer_id", "orders", "usd_total")
    assert rows_of(feeds.read_customer_totals(spark, os.path.join(scratch, "cust"))) == rows_of(span)

    daily = fct.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.round(F.sum(F.col("usd_amount").cast("decimal(28,8)")), 2).cast("double").alias("usd_total")
    )
    assert rows_of(feeds.read_daily_revenue(spark, os.path.join(scratch, "day"))) == rows_of(daily)

    dq = feeds.read_dq_counts(spark, os.path.join(scratch, "dq"))
    assert dq.agg(F.sum("rows")).first()[0] == src.orders().count()
    assert os.path.exists(os.path.join(scratch, "cust", feeds.SNAPSHOTS, "upto=1", "_SUCCESS"))


def test_keyed_sink_ignores_an_unfinished_snapshot(spark, data_root, landing, scratch):
    folder, land = landing
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    sink, ck = os.path.join(scratch, "cust"), os.path.join(scratch, "cust_ck")
    land(1)
    land(2)
    feed = feeds.order_feed(spark, folder, max_files_per_trigger=1)
    feeds.run_to_end(feeds.start_keyed_upserts(feeds.customer_total_changes(feed, src.rates()), sink, ck, ["customer_id"], compact_every=2))
    fct = marts.fct_orders(src.orders(), src.rates())
    want = rows_of(reports.customer_order_span(fct).select("customer_id", "orders", "usd_total"))
    assert rows_of(feeds.read_customer_totals(spark, sink)) == want
    # a snapshot stopped before its success marker: readers fall back to the batches
    os.remove(os.path.join(sink, feeds.SNAPSHOTS, "upto=1", "_SUCCESS"))
    assert rows_of(feeds.read_customer_totals(spark, sink)) == want


def test_late_older_version_does_not_overwrite(spark, scratch):
    import pyarrow as pa

    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    schema = pa.schema(
        [("order_id", pa.int64()), ("customer_id", pa.int64()), ("order_date", pa.string()), ("total_amount", pa.float64()),
         ("currency", pa.string()), ("status", pa.string()), ("ingested_at", pa.timestamp("us"))]
    )

    def land(name, rows):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), os.path.join(folder, name))

    sink, ck = os.path.join(scratch, "cur"), os.path.join(scratch, "ck")

    def run():
        feeds.run_to_end(feeds.start_keyed_upserts(feeds.current_order_changes(feeds.order_feed(spark, folder)), sink, ck, ["order_id"]))

    land("a.parquet", [(1, 5, "2023-01-01", 10.0, "USD", "SHIPPED", dt.datetime(2023, 1, 3))])
    run()
    # an older version and a row without order id arrive later
    land("b.parquet", [(1, 5, "2023-01-01", 10.0, "USD", "PENDING", dt.datetime(2023, 1, 2)), (None, 5, "2023-01-01", 1.0, "USD", "X", dt.datetime(2023, 1, 2))])
    run()
    got = feeds.read_current_orders(spark, sink).collect()
    assert [(r.order_id, r.status) for r in got] == [(1, "SHIPPED")]
