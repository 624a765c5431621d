"""Shards of near-equal size from a k-d tree over document metadata.

The tree starts with all shards at its root. Every node is cut along the
dimension in which its documents spread widest, at the weighted quantile that
gives each side its share of the bytes, until one shard is left per leaf. All
nodes of a level are cut together, from histograms that Spark sums up; their
size depends on the number of shards, not on the data.

Equal texts stay in one shard. Only a text whose copies outweigh a whole shard
is split over several. The few groups that are too heavy to leave a cut even are
placed first, largest first, and the tree fills what room they leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.running_totals import add_running_total, random_range
from clvflow.llm.tables import stored

SHARDS = 24
# A group of copies is heavy from this part of a shard on: there are at most SHARDS * HEAVY of them.
HEAVY = 20
BINS = 1024
ROW_BYTES = 8
DIMENSIONS = ("log_size", "first_id", "source_code")


def _measure(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, text_crc32, text_key and source_code."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.crc32(F.encode(F.coalesce("source", F.lit("")), "UTF-8")).alias("source_code"),
    )


def _split_oversize(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """``rows`` with ``piece``: 0, or one of several for copies that outweigh a shard (fewer texts than shards)."""
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("_all")).filter(F.col("_all") > shard_bytes).collect()
    piece = F.lit(0)
    for group in groups:
        pieces = int(group["_all"] / shard_bytes * HEAVY) + 1
        dealt = F.pmod(F.xxhash64("doc_id"), F.lit(pieces)).cast("int")
        piece = F.when(F.col("text_key") == group["text_key"], dealt).otherwise(piece)
    return rows.withColumn("piece", piece)


def _place_heavy(heavy: list, shards: int) -> tuple[dict, list[float]]:
    """Shard of each heavy unit, largest first into the emptiest shard, and the bytes then in each shard."""
    load, at = [0.0] * shards, {}
    for unit in sorted(heavy, key=lambda u: (-u["weight"], u["text_key"], u["piece"])):
        shard = min(range(shards), key=lambda s: (load[s], s))
        load[shard] += unit["weight"]
        at[unit["text_key"], unit["piece"]] = shard
    return at, load


def _crossing(histogram: dict[int, float], goal: float) -> tuple[int, float]:
    """The bin in which the running sum reaches ``goal``, and the sum before that bin."""
    before = 0.0
    for b in sorted(histogram):
        if before + histogram[b] >= goal:
            return b, before
        before += histogram[b]
    return max(histogram) + 1, before


def _sums(rows: DataFrame, key: str) -> dict[int, dict[int, float]]:
    """Bytes per node and value of ``key``."""
    out: dict[int, dict[int, float]] = {}
    for r in rows.groupBy("node", key).agg(F.sum("weight").alias("_w")).collect():
        out.setdefault(r["node"], {})[r[key]] = r["_w"]
    return out


def _tree(units: DataFrame, room: list[float]) -> DataFrame:
    """``units`` with ``node``, their shard: a k-d tree whose leaves get bytes in proportion to ``room``.

    A node goes by the first of its shards. Each level joins the table of its
    cuts, which has fewer rows than there are shards.
    """
    spark = units.sparkSession
    bounds = [f(F.col(d).cast("double")).alias(f"{d}{i}") for d in DIMENSIONS for i, f in enumerate((F.min, F.max))]
    whole = units.agg(*bounds).first()
    width = {d: (whole[f"{d}1"] or 0) - (whole[f"{d}0"] or 0) or 1.0 for d in DIMENSIONS}
    value = F.element_at(F.array(*[F.col(d).cast("double") for d in DIMENSIONS]), F.col("dimension"))
    place = F.floor((value - F.col("low")) / F.col("spread") * (BINS - 1)).cast("int")
    units = units.withColumn("node", F.lit(0)).withColumn("mix", random_range("unit_key", BINS))
    nodes = [(0, len(room))]
    while nodes := [n for n in nodes if n[1] - n[0] > 1]:
        found = {r["node"]: r for r in units.groupBy("node").agg(F.sum("weight").alias("_all"), *bounds).collect()}
        nodes = [n for n in nodes if n[0] in found]
        if not nodes:
            break
        axes, goals = [], {}
        for first, last in nodes:
            r, middle = found[first], (first + last) // 2
            spans = [r[f"{d}1"] - r[f"{d}0"] for d in DIMENSIONS]
            widest = max(range(len(spans)), key=lambda i: spans[i] / width[DIMENSIONS[i]])
            axes.append((first, widest + 1, r[f"{DIMENSIONS[widest]}0"], spans[widest] or 1.0))
            goals[first] = r["_all"] * sum(room[first:middle]) / (sum(room[first:last]) or 1.0)
        axis = spark.createDataFrame(axes, "node int, dimension int, low double, spread double")
        binned = units.join(F.broadcast(axis), "node", "left").withColumn("place", place)
        coarse = _sums(binned.filter("place is not null"), "place")
        edges = {node: _crossing(coarse[node], goal) for node, goal in goals.items()}
        edge = spark.createDataFrame([(n, b) for n, (b, _) in edges.items()], "node int, place int")
        fine = _sums(binned.join(F.broadcast(edge), ["node", "place"], "left_semi"), "mix")
        cuts = []
        for first, last in nodes:
            b, before = edges[first]
            inside, goal = fine.get(first, {0: 0}), goals[first] - before
            m, inner = _crossing(inside, goal)
            if goal - inner > inside.get(m, 0) / 2:  # the nearer side of the last step
                m += 1
            cuts.append((first, b, m, (first + last) // 2))
        cut = spark.createDataFrame(cuts, "node int, edge int, inner int, middle int")
        right = (F.col("place") > F.col("edge")) | ((F.col("place") == F.col("edge")) & (F.col("mix") >= F.col("inner")))
        moved = binned.join(F.broadcast(cut), "node", "left")
        units = moved.withColumn("node", F.when(right, F.col("middle")).otherwise(F.col("node"))).select(units.columns)
        nodes = [half for first, last in nodes for half in ((first, (first + last) // 2), ((first + last) // 2, last))]
    return units


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and slot (its place in the shard, from 0 without gaps).

    A document weighs its UTF-8 bytes plus ROW_BYTES; NULL texts weigh ROW_BYTES.
    """
    rows = stored(_measure(docs))
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows = _split_oversize(rows, total / shards)
    units = stored(
        rows.groupBy("text_key", "piece").agg(
            F.sum("size").alias("weight"),
            F.log2(F.max("size")).alias("log_size"),
            F.coalesce(F.min("doc_id"), F.lit(0)).alias("first_id"),
            F.min("source_code").alias("source_code"),
        ).withColumn("unit_key", F.xxhash64("text_key", "piece"))
    )
    heavy_from = total / shards / HEAVY
    heavy, load = _place_heavy(units.filter(F.col("weight") > heavy_from).collect(), shards)
    # Filling each shard up to a common level leaves no room in shards above it.
    level = total / shards
    room = [max(0.0, level - x) for x in load]
    light = units.filter(F.col("weight") <= heavy_from)
    placed = _tree(light, room).select("text_key", "piece", F.col("node").alias("shard"))
    if heavy:
        fixed = docs.sparkSession.createDataFrame([(*k, s) for k, s in heavy.items()], "text_key long, piece int, shard int")
        placed = placed.unionByName(fixed)
    rows = rows.join(placed, ["text_key", "piece"]).withColumn("_key", F.xxhash64("doc_id")).withColumn("_one", F.lit(1))
    rows = rows.withColumn("_range", random_range("_key", 256))
    slots = add_running_total(rows, ["shard"], "_range", ["_key", "doc_id", "text_key"], "_one", "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard``. Rows that repeat a doc_id and its text go to one shard; rows without a doc_id are left out."""
    plan = shard_plan(docs, shards).select("doc_id", F.col("text_crc32").alias("_crc"), "shard").distinct()
    rows = docs.drop("shard").withColumn("_crc", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    return rows.join(plan, ["doc_id", "_crc"]).drop("_crc").select(*[c for c in docs.columns if c != "shard"], "shard")


def document_shards(spark, source_dir: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    plan = shard_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return plan.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
