"""Connected components of a graph given as an edge list.

Alternating stars: in turn, every node hands its larger neighbours, then its
smaller ones, to the smallest node it sees. Each pass keeps the components and
flattens them towards stars around their smallest node, so a chain of a
thousand nodes needs about as many passes as its length has binary digits.
Edges never outnumber those of the input, and a node with very many neighbours
is reduced by partial aggregates and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges that one task reads; a graph that shrinks is read by fewer tasks.
EDGES_PER_TASK = 200_000


def _pass(edges: DataFrame, larger: bool) -> DataFrame:
    """One star pass over edges (u, v) with u > v."""
    if larger:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy("u").agg(F.min("v").alias("_least"))
    least = least.select("u", F.least("u", "_least").alias("_least"))
    moved = near.join(least, "u")
    if larger:
        moved = moved.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("_least").alias("v")).unionByName(
            least.select("u", F.col("_least").alias("v"))
        )
    return moved.filter(F.col("u") > F.col("v"))


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that some edge links to a smaller node of its component.

    ``root`` is the smallest node of the component; roots themselves and nodes
    without edges have no row. NULL ends and loops are ignored. Each pass is
    checkpointed to the shared checkpoint folder.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNull() | F.col(b).isNull())
    current = pairs.toDF("u", "v", "_gap").filter(~F.col("_gap") & (F.col("u") > F.col("v"))).select("u", "v").distinct()
    current = current.checkpoint()
    mark = None
    while True:
        current = _pass(_pass(current, True), False).distinct().checkpoint()
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        current = current.coalesce(1 + seen[0] // EDGES_PER_TASK)
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
