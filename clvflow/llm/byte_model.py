"""Code length of texts under a byte model with back-off: prediction by partial matching.

Training counts which byte follows which context of up to ORDER bytes. A byte is
predicted from its longest context that was seen. When that context never had
the byte, the model pays for an escape, leaves out the symbols that the context
has already ruled out, and goes on with a context one byte shorter; below the
empty context all remaining bytes are alike. The more different symbols followed
a context, the likelier an escape from it.

Counts of the whole corpus stay in a stored table; none is left out. Tasks hold
the probabilities of the commonest grams (a context and the byte after it). All
others are scored once each beside the part of the trie that they need: grams
whose contexts end alike stand together, and that part holds every longer context
there is. A word model with add-one smoothing is scored beside it, over the full
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.tables import stored
from clvflow.llm.words import word_hashes

ORDER = 5
# Grams whose probabilities each task holds; those of all others are joined.
COMMON_GRAMS = 3_000_000
# Contexts up to this order are few in any corpus, so that every task can hold them.
SHORT = 2
# Grams from which a part of the trie is built at once.
PART_GRAMS = 1_000_000
# What every symbol seen after a context gives up to the context's escape.
DISCOUNT = 0.5
# Words whose counts each task holds; the counts of all others are joined.
COMMON_WORDS = 500_000
# Bytes and words that are looked up at once, so that long texts need no more memory than short ones.
BLOCK_BYTES = 1 << 18
# Grams or words whose repetitions are counted before they leave a task.
COUNTED_AT_ONCE = 1 << 22
# Never part of UTF-8: stands before a text and closes it.
EDGE = 0xFF
SYMBOLS = 256
GRAM, WORD = 0, 1


def _gram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The number of its text and a gram for every byte and every text's end, in blocks of bounded size.

    A gram packs the ORDER bytes before a byte and the byte itself. A-Z count as a-z.
    """
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        view = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
        for at in range(0, len(view) + 1, BLOCK_BYTES):
            end = min(at + BLOCK_BYTES, len(view) + 1)
            first = max(at - ORDER, 0)
            part = view.slice(first, min(end, len(view)) - first).to_pybytes().lower()
            held.append(bytes([EDGE]) * (ORDER - at + first) + part + bytes([EDGE]) * (end > len(view)))
            rows.append(row)
            size += end - at
            if size >= BLOCK_BYTES:
                yield _packed(rows, held)
                held, rows, size = [], [], 0
    if held:
        yield _packed(rows, held)


def _packed(rows: list[int], parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row and gram of each byte of each part but its first ORDER."""
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    packed = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for i in range(ORDER + 1):
        packed = (packed << np.uint64(8)) | data[i : len(packed) + i]
    sizes = np.array([len(p) for p in parts])
    inside = np.ones(len(data), dtype=bool)
    inside[(np.cumsum(sizes)[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return np.repeat(rows, sizes - ORDER), packed[inside[: len(packed)]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(kind: int, values: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(values), return_counts=True)
        columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["kind", "key", "n"])

    for batch in batches:
        texts = batch.column("text")
        words = (word_hashes(t.as_py()) for t in texts if t.is_valid)
        for kind, values in ((GRAM, (grams for _, grams in _gram_blocks(texts))), (WORD, words)):
            held, size = [], 0
            for v in values:
                held.append(v)
                size += len(v)
                if size >= COUNTED_AT_ONCE:
                    yield counted(kind, held)
                    held, size = [], 0
            if held:
                yield counted(kind, held)


class Lookup:
    """Positions of 64-bit keys in a fixed set, found through a table of their leading hash bits."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        bucket = self._bucket(keys)
        self.order = np.argsort(bucket, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64(0))
        self.first = np.searchsorted(bucket[self.order], np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.longest = int(np.diff(self.first).max())

    def placed(self, values: np.ndarray) -> np.ndarray:
        """``values`` in the order of positions; the lookup forgets how its keys stood before."""
        values, self.order = values[self.order], None
        return values

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position in hash order per key (see ``order``), -1 where it is missing."""
        bucket = self._bucket(keys).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        found = np.where((self.keys[at] == keys) & (at < end), at, -1)
        left = np.flatnonzero((found < 0) & (at + 1 < end))
        for step in range(1, self.longest):
            if not len(left):
                break
            place = at[left] + step
            hit = self.keys[place] == keys[left]
            found[left[hit]] = place[hit]
            left = left[~hit & (place + 1 < end[left])]
        return found


class ByteModel:
    """The trie as one table of grams and one of contexts per order, with log10 probabilities."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, orders: np.ndarray):
        self.grams, self.contexts = [], []
        lower_keys = lower_counts = None
        for order in range(ORDER + 1):
            rows = orders == order
            by = np.argsort(grams[rows])
            keys, n = grams[rows][by], counts[rows][by].astype(np.float64)
            starts = np.flatnonzero(np.diff(keys >> np.uint64(8), prepend=np.uint64(2**64 - 1))) if len(keys) else np.zeros(0, np.int64)
            kinds = np.diff(np.append(starts, len(keys))).astype(np.float64)
            total = np.add.reduceat(n, starts) if len(keys) else np.zeros(0)
            norm = np.log10(total)
            table = Lookup(keys)
            own = np.log10(n - DISCOUNT) - np.repeat(norm, kinds.astype(np.int64))
            self.grams.append((table, np.append(np.log10(n - DISCOUNT)[table.order], 0), np.append(own[table.order], 0)))
            # What is left one order lower once this context's symbols are ruled out.
            if order:
                at = np.searchsorted(lower_keys, keys & np.uint64((1 << (8 * order)) - 1))
                ruled_out = np.add.reduceat(lower_counts[at], starts) if len(keys) else total
                context = (keys[starts] >> np.uint64(8)) & np.uint64((1 << (8 * (order - 1))) - 1)
                i = np.searchsorted(lower_contexts, context)
                rest, others = lower_total[i] - ruled_out, lower_kinds[i] - kinds
            else:
                rest = others = SYMBOLS - kinds
            with np.errstate(divide="ignore"):
                left = np.log10(np.maximum(rest, 1))
                escape = np.where(others > 0, np.log10(DISCOUNT * np.maximum(others, 1)) - left, 0.0)
                contexts = keys[starts] >> np.uint64(8)
                places = Lookup(contexts)
                pay = np.log10(DISCOUNT * kinds) - norm
            self.contexts.append((places, *(np.append(x[places.order], 0) for x in (pay, left, escape))))
            lower_keys, lower_counts, lower_contexts, lower_total, lower_kinds = keys, n, contexts, total, kinds

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the bytes before it."""
        out = np.zeros(len(grams))
        open_rows = np.arange(len(grams))
        # Per open row, once a longer context was seen: log of what is left here, and of an escape from it.
        left = escape = np.full(len(grams), np.nan)
        for order in range(ORDER, -1, -1):
            keys = grams[open_rows] & np.uint64((1 << (8 * (order + 1))) - 1)
            table, count, own = self.grams[order]
            at = table.find(keys)
            hit = at >= 0
            out[open_rows[hit]] += np.where(np.isnan(left[hit]), own[at[hit]], count[at[hit]] - left[hit])
            open_rows, keys, left, escape = open_rows[~hit], keys[~hit], left[~hit], escape[~hit]
            if not len(open_rows):
                return out
            places, pay, next_left, next_escape = self.contexts[order]
            at = places.find(keys >> np.uint64(8))
            seen = at >= 0
            out[open_rows[seen]] += np.where(np.isnan(left[seen]), pay[at[seen]], escape[seen])
            left, escape = np.where(seen, next_left[at], np.nan), np.where(seen, next_escape[at], np.nan)
        out[open_rows] -= np.where(np.isnan(left), np.log10(SYMBOLS), left)
        return out


def _most_common(counts: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counts`` from the lowest count at which no more than ``limit`` rows remain."""
    kept, least = 0, None
    for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).toLocalIterator():
        if kept + r["rows"] > limit:
            break
        kept, least = kept + r["rows"], r["n"]
    return counts.filter(F.col("n") >= F.lit(least)) if least is not None else counts.limit(0)


def _summed(keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams cut to contexts of ``order`` bytes, with the sums of their counts."""
    short, at = np.unique(keys & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
    return short, np.bincount(at, weights=counts, minlength=len(short))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of rows sorted by their first column, in blocks that keep equal values together."""
    held, size, full = [], 0, PART_GRAMS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < full:
            continue
        rows = pa.Table.from_batches(held)
        ends = np.asarray(rows.column(0))
        last = int(np.searchsorted(ends, ends[-1]))
        if last:
            yield tuple(np.asarray(c) for c in rows.slice(0, last).columns)
        held = rows.slice(last).to_batches()
        size -= last
        full = max(PART_GRAMS, 2 * size)
    if size:
        yield tuple(np.asarray(c) for c in pa.Table.from_batches(held).columns)


def _score_grams(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = shared.value
        for ends, keys, counts in _parts(batches):
            asked = counts == 0
            if not asked.any():
                continue
            near = ~asked & np.isin(ends, ends[asked])
            grams, n = keys[near].view(np.uint64), counts[near]
            levels = [*lower, *(_summed(grams, n, order) for order in range(SHORT + 1, ORDER + 1))]
            orders = np.repeat(np.arange(ORDER + 1), [len(k) for k, _ in levels])
            model = ByteModel(np.concatenate([k for k, _ in levels]), np.concatenate([c for _, c in levels]), orders)
            scores = model.score(keys[asked].view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys[asked]), pa.array(scores)], names=["key", "score"])

    return run


def gram_scores(asked: DataFrame, grams: DataFrame) -> DataFrame:
    """(key, score) of the distinct grams ``asked`` (key), under the trie of all ``grams`` (key, n)."""
    short = F.col("key").bitwiseAND(F.lit((1 << (8 * (SHORT + 1))) - 1))
    few = grams.groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys, counts = np.asarray(few["key"]).view(np.uint64), np.asarray(few["n"])
    shared = asked.sparkSession.sparkContext.broadcast([_summed(keys, counts, order) for order in range(SHORT + 1)])
    # Equal in the last bytes of their contexts: all grams that a longer context of an asked one can have.
    end = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * (SHORT + 1))) - 1)).alias("end")
    rows = grams.select(end, "key", "n").unionByName(asked.distinct().select(end, "key", F.lit(0).cast("long").alias("n")))
    return rows.repartition("end").sortWithinPartitions("end").mapInArrow(_score_grams(shared), "key long, score double")


def _common_grams(grams: DataFrame, limit: int) -> tuple[Lookup, np.ndarray]:
    """The commonest grams and their log10 probabilities: each was seen, so its own context tells."""
    context = F.shiftright("key", 8).alias("context")
    totals = grams.groupBy(context).agg(F.sum("n").alias("total"))
    top = _most_common(grams, limit).select("key", "n", context).join(totals, "context").select("key", "n", "total").toArrow()
    table = Lookup(np.asarray(top["key"]).view(np.uint64))
    return table, table.placed(np.log10(np.asarray(top["n"]) - DISCOUNT) - np.log10(np.asarray(top["total"])))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, chances, table, logs = shared.value
        for whole in batches:
            # Few texts at a time, as each lists what the tables don't hold.
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = batch.column("text")
                score, counts = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
                others = []
                for rows, keys in _gram_blocks(texts):
                    place = grams.find(keys)
                    held = place >= 0
                    score += np.bincount(rows[held], chances[place[held]], len(texts))
                    counts += np.bincount(rows[~held], minlength=len(texts))
                    others.append(keys[~held].view(np.int64))
                tokens, common, known, rare = [], [], [], []
                for text in texts:
                    words = word_hashes(text.as_py())
                    places = [table.find(words[i : i + BLOCK_BYTES]) for i in range(0, len(words), BLOCK_BYTES)]
                    at = np.concatenate(places) if places else np.zeros(0, np.int64)
                    tokens.append(len(words))
                    known.append(int((at >= 0).sum()))
                    common.append(float(logs[at[at >= 0]].sum()))
                    rare.append(words[at < 0].view(np.int64))
                columns = [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(score),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(others))),
                    pa.array(tokens, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(common, pa.float64()),
                    pa.array(rare, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "score", "others", "tokens", "known", "common", "rare"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """Per document of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the byte model's log10 probability of the text and its end,
    ``base_score`` the word model's, where an end counts as one more token.
    ``training`` has a text column too. NULL texts count as empty, in both.
    ``common_grams`` bounds what tasks hold in memory and changes no score.
    """
    texts = training.select(F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count, "kind int, key long, n long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    grams, words = (counts.filter(F.col("kind") == kind).select("key", "n") for kind in (GRAM, WORD))
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = texts.count()
    total, kinds = total + ends, kinds + (ends > 0)

    common = _most_common(words, COMMON_WORDS)
    top = common.toArrow()
    table = Lookup(np.asarray(top["key"]).view(np.uint64))
    logs = table.placed(np.log10(np.asarray(top["n"]) + 1.0))
    shared = docs.sparkSession.sparkContext.broadcast((*_common_grams(grams, common_grams), table, logs))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("row", F.monotonically_increasing_id())
    schema = "row long, doc_id long, score double, others array<long>, tokens long, known long, common double, rare array<long>"
    scored = stored(rows.mapInArrow(_score(shared), schema))

    others = stored(scored.select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times")))
    chances = stored(gram_scores(others.select("key"), grams))
    others = others.join(chances, "key").groupBy("row").agg(F.sum(F.col("score") * F.col("times")).alias("_others"))
    rare = scored.select("row", F.explode("rare").alias("key"))
    rare = rare.join(words, "key").groupBy("row").agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_logs"))
    joined = scored.drop("rare", "others").join(rare, "row", "left").join(others, "row", "left")
    n_tokens = F.col("tokens") + 1
    end = float(np.log10(ends + 1.0))
    base = F.col("common") + F.coalesce("_logs", F.lit(0.0)) + F.lit(end) - n_tokens * F.lit(float(np.log10(total + kinds + 1.0)))
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("_others", F.lit(0.0))).alias("score"),
    )


def document_code_lengths(spark, source_dir: str) -> DataFrame:
    """Scores of every document under models learned from six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    away = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, docs.filter(~away))
    return scored.select("doc_id", away.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
