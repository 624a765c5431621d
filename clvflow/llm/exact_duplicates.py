"""Exact duplicates through an extendible-hash index kept in shared files.

Every text has a 64-bit key. A directory maps the leading bits of the keys to
buckets: while a bucket holds too many keys, it splits in two by one more bit,
and the directory doubles when a bucket needs more bits than it has. Texts are
dealt to their buckets and compared byte by byte there; copies are counted where
they are read, so a text with very many copies reaches its bucket as a few rows.
Tasks that own ranges of buckets chain the texts that share a key and write the
index. Each document then finds its text through its bucket.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.llm.tables import stored
from clvflow.operators.currency import broadcast_if_small
from clvflow.operators.skew import hot_keys, lookup_join

# Keys that a bucket may hold before it splits.
BUCKET_KEYS = 100_000


def _slot(bits: int) -> Column:
    """The directory slot of a key: its leading ``bits``."""
    return F.shiftrightunsigned("key", 64 - bits)


def directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The bucket of every used slot, and the bits that tell a key's slot.

    Columns: slot, bucket (the first slot of the bucket) and depth, the number of
    leading bits that the bucket's keys share. ``keys`` has different keys, and
    ``capacity`` is 2 or more. The directory starts at the size that evenly filled
    buckets need and doubles until no slot is overfull; a bucket is the widest
    range of slots that fits, all wider ones having split.
    """
    bits = max(1, math.ceil(math.log2(max(keys.count() / capacity, 1))) + 1)
    while True:
        slots = stored(keys.groupBy(_slot(bits).alias("slot")).agg(F.count(F.lit(1)).alias("n")))
        if (slots.agg(F.max("n")).first()[0] or 0) <= capacity:
            break
        bits += 1
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    first = F.expr(f"shiftleft(shiftrightunsigned(slot, {bits} - depth), {bits} - depth)")
    levels = levels.withColumn("bucket", first)
    fits = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("n")).filter(F.col("n") <= capacity).drop("n")
    widest = levels.join(fits, ["depth", "bucket"]).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("_b"))
    return widest.select("slot", "_b.bucket", "_b.depth"), bits


def exact_index(texts: DataFrame) -> DataFrame:
    """One entry per different text: bucket, key, link, text_sha256, keep_id (its largest id) and group_size.

    ``texts`` has doc_id, bucket, key and text. ``link`` is the entry's place in the
    chain of texts that share its key. Every file holds a range of buckets.
    """
    compared = texts.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = compared.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return stored(entries.repartitionByRange("bucket", "key").withColumn("link", F.row_number().over(chain)))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are; NULL counts as empty. Of equal
    texts the row with the largest doc_id stays; a NULL doc_id is below all others.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).withColumn("key", F.xxhash64("text"))
    digests = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")))
    keys = stored(digests.groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    buckets, bits = directory(keys, capacity)
    buckets = broadcast_if_small(stored(buckets).drop("depth"))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", _slot(bits)).join(buckets, "slot").drop("slot")

    index = exact_index(dealt(texts)).select("key", F.col("bucket").alias("_bucket"), F.col("text_sha256").alias("_sha256"), "keep_id", "group_size")
    same = (F.col("bucket") == F.col("_bucket")) & (F.col("text_sha256") == F.col("_sha256"))
    found = lookup_join(dealt(digests), index, "key", "inner", hot=hot_keys(keys, "key", rows="n"), also=same)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark, source_dir: str) -> DataFrame:
    """Exact copies over the whole documents table."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
