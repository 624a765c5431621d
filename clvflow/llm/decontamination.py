"""Documents that contain benchmark passages, found by greedy string tiling.

Five-word seeds that a document shares with a test item make the pair a
candidate. Tiling then marks the longest run of words that both have and that is
not marked yet, again and again, down to five words. The part of the item's
words under tiles is its coverage. Tiles may come in any order, so a passage
whose sentences were moved around still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.tables import stored
from clvflow.llm.words import windows, word_hashes

SEED_WORDS = 5
COVERAGE = 0.75
# Words of test items that one pass over the documents looks for; more items take more passes.
BLOCK_WORDS = 2_000_000


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(t.as_py()) for t in batch.column("text")]
        seeds = [np.unique(windows(w, SEED_WORDS)).view(np.int64) for w in words]
        kind = pa.list_(pa.int64())
        columns = [batch.column("item_id"), pa.array([w.view(np.int64) for w in words], kind), pa.array(seeds, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "item_words", "item_seeds"])


def _seeded(seeds):
    """Documents that have any of the broadcast seeds: the words under them, a 0 between separate runs, and the seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = seeds.value
        for batch in batches:
            rows, words, found = [], [], []
            for row, text in enumerate(batch.column("text")):
                all_words = word_hashes(text.as_py())
                marks = windows(all_words, SEED_WORDS)
                hits = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, marks), len(wanted) - 1)] == marks)
                if not len(hits):
                    continue
                under = np.zeros(len(all_words) + 1, dtype=bool)
                for i in range(SEED_WORDS):
                    under[hits + i] = True
                runs = np.where(under[:-1], all_words, np.uint64(0))
                keep = under[:-1] | np.concatenate([[False], under[:-2]])
                rows.append(row)
                words.append(runs[keep].view(np.int64))
                found.append(np.unique(marks[hits]).view(np.int64))
            kind = pa.list_(pa.int64())
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(words, kind), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "doc_words", "doc_seeds"])

    return run


def tile(item: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """(start in item, start in doc, words) of the greedy tiles, longest first.

    Equal fingerprints of five words seed the matches; seeds in a row on one
    diagonal make a longer one. A match that an earlier tile overlaps is cut to
    its free part and waits for its turn again.
    """
    a, b = windows(item, SEED_WORDS), windows(doc, SEED_WORDS)
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
    size = high - low
    i = np.repeat(np.arange(len(a)), size)
    j = order[np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())] if size.sum() else i
    by = np.lexsort((i, j - i))
    i, j = i[by], j[by]
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
    starts = np.concatenate([[0], breaks]) if len(i) else breaks
    lengths = np.diff(np.concatenate([starts, [len(i)]])) + SEED_WORDS - 1
    by_length: dict[int, list[tuple[int, int]]] = {}
    for s, n in zip(starts.tolist(), lengths.tolist()):
        by_length.setdefault(n, []).append((int(i[s]), int(j[s])))
    used_a, used_b, tiles = np.zeros(len(item), dtype=bool), np.zeros(len(doc), dtype=bool), []
    for n in range(max(by_length, default=0), SEED_WORDS - 1, -1):
        for x, y in sorted(by_length.pop(n, [])):
            taken = used_a[x : x + n] | used_b[y : y + n]
            if not taken.any():
                used_a[x : x + n] = used_b[y : y + n] = True
                tiles.append((x, y, n))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
            for s, e in zip(edges[0::2].tolist(), edges[1::2].tolist()):
                if e - s >= SEED_WORDS:
                    by_length.setdefault(e - s, []).append((x + s, y + s))
    return tiles


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverage, count = [], []
        for item, doc in zip(batch.column("item_words"), batch.column("doc_words")):
            item = np.asarray(item.values).view(np.uint64)
            tiles = tile(item, np.asarray(doc.values).view(np.uint64))
            coverage.append(sum(n for _, _, n in tiles) / len(item))
            count.append(len(tiles))
        columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(coverage, pa.float64()), pa.array(count, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage", "tiles"])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every test item that a document covers to the given part.

    NULL texts match nothing, nor do items of fewer than five words, which say
    too little. Rows without a doc_id or item_id are left out; repeated rows and
    equal items are each reported.
    """
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    items = stored(items.mapInArrow(_hash_words, "item_id long, item_words array<long>, item_seeds array<long>"))
    items = items.filter(F.size("item_seeds") > 0)
    blocks = int((items.agg(F.sum(F.size("item_words"))).first()[0] or 0) // BLOCK_WORDS) + 1
    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    out = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_words"), F.lit(blocks)) == block)
        seeds = part.select(F.explode("item_seeds").alias("seed")).distinct().toPandas()["seed"].to_numpy(dtype=np.int64)
        wanted = docs.sparkSession.sparkContext.broadcast(np.sort(seeds.view(np.uint64)) if len(seeds) else np.zeros(1, np.uint64))
        seeded = texts.mapInArrow(_seeded(wanted), "doc_id long, doc_words array<long>, doc_seeds array<long>")
        seeded = stored(seeded.withColumn("row", F.monotonically_increasing_id()))
        found = _pairs(seeded, part, coverage)
        out = found if out is None else out.unionByName(found)
    return out


def _pairs(seeded: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """Tile the pairs that share enough seeds to reach the coverage: a tile of n words has n - 4 seeds."""
    items = items.withColumn("item", F.monotonically_increasing_id())
    of_items = items.select("item", F.size("item_words").alias("_words"), F.explode("item_seeds").alias("seed"))
    shared = seeded.select("row", F.explode("doc_seeds").alias("seed")).join(of_items, "seed")
    pairs = shared.groupBy("row", "item").agg(F.count(F.lit(1)).alias("_shared"), F.first("_words").alias("_words"))
    # Repeated seeds count once per item, so an item that repeats itself needs only one.
    distinct = items.select("item", (F.size("item_words") - F.size("item_seeds")).alias("_repeats"))
    pairs = pairs.join(distinct, "item")
    enough = F.col("_shared") + F.col("_repeats") >= F.col("_words") * coverage / SEED_WORDS
    pairs = pairs.filter(enough).select("row", "item")
    rows = pairs.join(items.select("item", "item_id", "item_words"), "item").join(seeded.select("row", "doc_id", "doc_words"), "row")
    tiled = rows.select("doc_id", "item_id", "item_words", "doc_words")
    tiled = tiled.mapInArrow(_cover, "doc_id long, item_id long, coverage double, tiles long")
    return tiled.filter(F.col("coverage") >= coverage)


def benchmark_leaks(spark, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and how much of it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
