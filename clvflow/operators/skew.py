"""Joins that stay balanced when one key holds a large share of the rows.

A shop's guest-checkout account or a NULL customer id can hold a third of all
orders. A hash-partitioned join sends every row of such a key to one task, so
hot keys are salted: their fact rows are spread over as many sub-keys as their
number asks for, and their few lookup rows are replicated once per sub-key.
Ordinary keys keep a single sub-key, so the shuffle join is unchanged for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the probe side's rows, and is
# cut into parts of at most that share. There are fewer than 1 / HOT_SHARE hot keys,
# which bounds the broadcast, and at most twice as many parts.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE, rows: str | None = None) -> DataFrame:
    """Keys (NULL included) holding more than ``min_share`` of ``df``'s rows, and the parts to cut each into.

    One pass over the key column with map-side partial counts; the result has
    fewer than ``1 / min_share`` rows, so it is safe to broadcast. Where ``df``
    is counted already, ``rows`` names the column with the counts.
    """
    counts = df.groupBy(key).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_rows"))
    total = F.broadcast(counts.agg(F.sum("_rows").alias("_total")))
    target = F.greatest(F.col("_total") * min_share, F.lit(1.0))
    parts = F.ceil(F.col("_rows") / target).cast("int")
    return counts.crossJoin(total).select(F.col(key).alias("_hot_key"), parts.alias("_parts")).filter("_parts > 1")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    min_share: float = HOT_SHARE,
    null_safe: bool = False,
    hot: DataFrame | None = None,
    also: Column | None = None,
) -> DataFrame:
    """``facts`` joined to ``lookup`` on equal ``key``, hot keys salted.

    NULL keys match nothing unless ``null_safe``, where NULL matches NULL.

    ``lookup`` must hold at most one row per key (a dimension), so the
    replicated part is at most ``2 / min_share`` rows. ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. The salt of a fact row is a hash
    of its own values, so a recomputed task gets the same assignment. ``hot``
    may pass keys found earlier by :func:`hot_keys`, for repeated joins. ``also``
    is a further condition, such as a period; then at most one row per key may meet it.
    """
    if hot is None:
        hot = hot_keys(facts, key, min_share)
    hot = F.broadcast(hot)
    parts = F.coalesce("_parts", F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    tagged = (
        facts.join(hot, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        .withColumn("_salt", F.pmod(row_hash, parts).cast("int"))
        .drop("_hot_key", "_parts")
    )
    lk = (
        lookup.withColumnRenamed(key, "_lk_key")
        .join(hot, F.col("_lk_key").eqNullSafe(F.col("_hot_key")), "left")
        .withColumn("_lk_salt", F.explode(F.sequence(F.lit(0), parts - 1)))
        .drop("_hot_key", "_parts")
    )
    same = F.col(key).eqNullSafe(F.col("_lk_key")) if null_safe else F.col(key) == F.col("_lk_key")
    cond = same & (F.col("_salt") == F.col("_lk_salt"))
    if also is not None:
        cond = cond & also
    out = tagged.join(lk, cond, how)
    if how in ("left", "inner"):
        out = out.drop("_lk_key", "_lk_salt")
    return out.drop("_salt")


# Copies of one row produced inside a single task; larger counts are first cut
# into chunks of this size that are spread over tasks.
REPLICATE_CHUNK = 10_000


def replicate_rows(df: DataFrame, copies: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row repeated ``copies`` times (a non-negative count), ``copies`` dropped.

    Small counts are expanded in place. A row repeated more than ``chunk`` times
    first becomes one row per chunk, which a round-robin shuffle spreads over
    tasks, so no task holds or emits a whole large group.
    """
    n = F.col(copies)
    small = df.filter((n > 0) & (n <= chunk)).withColumn("_i", F.explode(F.sequence(F.lit(1), n))).drop("_i")
    large = (
        df.filter(n > chunk)
        .withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
        .repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_c")))
        .withColumn("_k", F.least(F.lit(chunk), n - F.col("_c") * chunk))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .drop("_c", "_k", "_i")
    )
    return small.unionByName(large).drop(copies)
