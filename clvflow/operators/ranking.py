"""Exact global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the distinct values are counted with a partial aggregate, cut into ranges at
approximate quantiles, ranked within each range in parallel, and shifted by the
row counts of the lower ranges (one small row per range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.operators.skew import lookup_join

RANGES = 256


def value_ranks(df: DataFrame, value: str, out: str = "below", ranges: int = RANGES, by: str | None = None) -> DataFrame:
    """One row per distinct ``value`` of ``df`` (per ``by`` group when given) with
    ``out`` = the number of rows of ``df`` in the same group whose value is
    strictly smaller. ``value`` must be non-NULL; the number of groups must be small."""
    group = [by] if by else []
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    probes = [i / ranges for i in range(1, ranges)]
    # range edges per group, from one aggregate of at most ranges - 1 values per group
    rows = counts.groupBy(*group).agg(F.percentile_approx(value, probes, 10000).alias("_edges")).collect()
    part = F.lit(0)
    for row in rows:
        bounds = sorted(set(row["_edges"] or []))
        if not bounds:
            continue
        edges = F.array(*[F.lit(b) for b in bounds])
        in_range = F.size(F.filter(edges, lambda b: b < F.col(value)))
        part = in_range if not by else F.when(F.col(by) == F.lit(row[by]), in_range).otherwise(part)
    counts = counts.withColumn("_range", part)
    within = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_in", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    per_range = counts.groupBy(*group, "_range").agg(F.sum("_n").alias("_rn"))
    lower = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*group, "_range", F.coalesce(F.sum("_rn").over(lower), F.lit(0)).alias("_off"))
    return counts.join(F.broadcast(offsets), [*group, "_range"]).select(
        *group, value, (F.col("_below_in") + F.col("_off")).cast("bigint").alias(out)
    )


def count_below(df: DataFrame, value: str, out: str = "below", ranges: int = RANGES) -> DataFrame:
    """Append ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller.

    ``value`` must be non-NULL and orderable; equal values get equal counts.
    """
    return lookup_join(df, value_ranks(df, value, out, ranges), value, "left")


def bucket_scores(df: DataFrame, values: list[str], n: int, buckets: int = 5) -> dict[str, F.Column]:
    """Per column of ``values``, the score 1..``buckets`` of each row:
    1 + floor(buckets x b / n), b being the rows of ``df`` (n in all) with a
    strictly smaller value in that column.

    b grows with the value, so score k + 1 starts at the smallest value whose b
    reaches k x n / buckets. Those ``buckets - 1`` thresholds per column come
    from the exact ranks of the distinct values, computed for all columns in one
    pass over the rows stacked as (column, value); the score is then a plain
    comparison on every row, with no join back to the rows. Values are compared
    as doubles, exact for integers below 2^53.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_col"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(values)])).alias("_s")
    ).select("_s._col", "_s._v")
    ranks = value_ranks(stacked, "_v", "_b", by="_col")
    firsts = [
        F.min(F.when(F.col("_b") * buckets >= F.lit(k * n), F.col("_v"))).alias(f"t{k}") for k in range(1, buckets)
    ]
    found = {row["_col"]: row for row in ranks.groupBy("_col").agg(*firsts).collect()}
    scores = {}
    for i, c in enumerate(values):
        score = F.lit(1)
        row = found.get(i)
        for k in range(1, buckets):
            t = row[f"t{k}"] if row is not None else None
            if t is not None:
                score = score + F.when(F.col(c) >= F.lit(t), 1).otherwise(0)
        scores[c] = score.cast("int")
    return scores
