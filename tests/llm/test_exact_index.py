"""The extendible-hash index: buckets, chains of texts that share a key, and hot texts. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from clvflow.llm.exact_duplicates import directory, exact_duplicates, exact_index


def test_buckets_hold_their_capacity_and_never_overlap(spark):
    rng = random.Random(5)
    # Half of the keys share their first 40 bits, so that a few buckets split very often.
    keys = {rng.getrandbits(64) for _ in range(200)} | {(7 << 60) + rng.getrandbits(24) for _ in range(200)}
    rows = spark.createDataFrame([(k - (1 << 64) if k >> 63 else k,) for k in keys], "key long")
    buckets, bits = directory(rows, 10)
    found = {r.slot: r for r in buckets.collect()}
    assert found.keys() == {k >> (64 - bits) for k in keys}
    assert bits > 40
    held = Counter((found[k >> (64 - bits)].bucket, found[k >> (64 - bits)].depth) for k in keys)
    assert max(held.values()) <= 10
    for bucket, depth in held:
        if depth:
            # The next wider range was overfull.
            assert sum(k >> (65 - depth) == bucket >> (bits - depth + 1) for k in keys) > 10
        assert held[bucket, depth] == sum(k >> (64 - depth) == bucket >> (bits - depth) for k in keys)


def test_texts_with_one_key_are_chained(spark):
    rows = spark.createDataFrame([(1, 0, 9, b"a"), (2, 0, 9, b"b"), (3, 0, 9, b"a"), (None, 0, 8, b"c")], "doc_id long, bucket long, key long, text binary")
    got = exact_index(rows).collect()
    assert sorted((r.key, r.link) for r in got) == [(8, 1), (9, 1), (9, 2)]
    assert {(r.keep_id, r.group_size) for r in got} == {(3, 2), (2, 1), (None, 1)}


def test_a_hot_text_has_one_group(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(docs, capacity=100)
    assert got.count() == 5000
    assert {tuple(r) for r in got.filter("doc_id % 3 = 0").select("keep_id", "group_size").distinct().collect()} == {(4998, 1667)}
    assert got.filter("doc_id % 3 > 0 and kept and group_size = 1").count() == 3333
