"""Align the tokens of two tokenizers on whole texts, and count which tokens end together.

Where a token of either side ends at the same byte, the texts of both fall into groups,
and the two last tokens of a group are linked. How often a pair is linked in the whole
corpus tells how usual it is for each document that has it.

Counting spills to files like an external sort. Tasks turn blocks of texts into runs:
records of a pair, a document and a number, sorted by the second side's id, then the
first's, cut into PARTS by the second side's id and compressed. Each part's pair counts
are merged from all runs through a heap, so memory holds one piece of each. Sorted that
way, all pairs of one second-side id pass by together, which gives the highest count
among them. The records are then streamed past the counts of their part and add up
what each document gets. Many runs are merged in several levels, and a part's
records are dealt to as many tasks as they need.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvflow.llm.tables import stored

# Texts are encoded in pieces of about this many characters, and runs written per block of texts.
PIECE_CHARS = 200_000
BLOCK_CHARS = 4_000_000
PARTS = 8
# Runs that one task merges, and runs of records that one task streams.
FAN_IN = 256
RUNS_PER_TASK = 64
# Pairs that are read from a run at once while merging.
CHUNK = 1 << 14

# The byte-level split into words, as the tokenizer's own pattern states it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words this long are left to the original library, whose time grows more slowly with them.
LONG_WORD = re.compile(r"\S{2000}|\s{2000}")
# No token of either side crosses a single space between letters.
BREAK = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def _letter_bytes() -> dict[str, int]:
    """Byte-level models spell every byte as one visible letter: printable Latin-1 as itself, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Encoders:
    """Both tokenizers, with the bytes of every token. The first is a byte-level model in JSON, the second a piece model."""

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        letters = _letter_bytes()
        vocabulary = {token: i for token, i in json.loads(byte_model)["model"]["vocab"].items() if all(c in letters for c in token)}
        special = {t["id"] for t in json.loads(byte_model)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if i not in special}
        # Ids of a byte-level model are its merges in order, so they serve as ranks.
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.original = Tokenizer.from_str(byte_model)
        self.original.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.size_a = np.array([len(t) for t in self.bytes_a])
        self.size_b = np.array([len(t) for t in self.bytes_b])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides for a space and the text; None where either doesn't spell it out."""
        sides = [], []
        for piece in _pieces(text):
            spaced = " " + piece
            if LONG_WORD.search(spaced):
                a = self.original.encode(spaced, add_special_tokens=False).ids
            else:
                a = self.fast.encode_ordinary(spaced)
            b = self.pieces.encode(piece)
            for ids, table in ((a, self.bytes_a), (b, self.bytes_b)):
                if b"".join(map(table.__getitem__, ids)) != spaced.encode():
                    return None
            sides[0].append(np.array(a, np.int32))
            sides[1].append(np.array(b, np.int32))
        return np.concatenate(sides[0]), np.concatenate(sides[1])


def _pieces(text: str) -> Iterator[str]:
    """The text cut at some of its single spaces, which are left out."""
    at = 0
    while len(text) - at > PIECE_CHARS and (space := BREAK.search(text, at + PIECE_CHARS)):
        yield text[at : space.start()]
        at = space.end()
    yield text[at:]


class GroupWriter:
    """Groups as text: ids of a side joined by commas, | between the sides and ; between groups."""

    def __init__(self, ids: int):
        words = [f"{i}{mark}" for mark in ",|;" for i in range(ids)]
        self.ids = ids
        self.table = np.array(words, dtype="S").view(np.uint8).reshape(len(words), -1)

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``last_a`` and ``last_b`` are the places of each group's last tokens."""
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        group_a, group_b = np.cumsum(mark_a > 0) - (mark_a > 0), np.cumsum(mark_b > 0) - (mark_b > 0)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        words = np.concatenate([a + mark_a * self.ids, b + mark_b * self.ids])[order]
        letters = self.table[words].ravel()
        return letters[letters != 0].tobytes()[:-1].decode()


def align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of either side that end at the same byte."""
    _, at_a, at_b = np.intersect1d(np.cumsum(size_a[a]), np.cumsum(size_b[b]), assume_unique=True, return_indices=True)
    return at_a, at_b


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers as one compressed run; the first is sorted."""
    first = np.diff(columns[0], prepend=0)
    return zstandard.compress(np.stack([first, *columns[1:]]).astype(np.int64).tobytes(), 1)


def _unpack(run: bytes, columns: int) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(run), np.int64).reshape(columns, -1).copy()
    np.cumsum(rows[0], out=rows[0])
    return rows


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``counts`` per different key; keys are sorted."""
    if not len(keys):
        return keys, counts
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[new], np.add.reduceat(counts, new)


_OUT = "row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups string, part int, rows array<long>, records binary, counts binary"


def _encode(byte_model: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(byte_model, piece_model)
        writer = GroupWriter(max(len(encoders.bytes_a), len(encoders.bytes_b)))
        documents, pairs, rows, size = [], [], [], 0

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            owner = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
            links = np.concatenate(pairs) if pairs else np.zeros(0, np.int64)
            by = np.argsort(links, kind="stable")  # keeps documents in order within a pair
            links, owner = links[by], owner[by]
            new = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (owner[1:] != owner[:-1]))) if len(links) else np.zeros(0, np.int64)
            times = np.diff(np.append(new, len(links)))
            links, owner = links[new], owner[new]
            part = (links >> 32) % PARTS
            out = [(*d, None, None, None, None) for d in documents]
            for p in np.unique(part).tolist():
                here = part == p
                run = _pack(links[here], owner[here], times[here])
                out.append((None, None, None, None, None, None, p, rows, run, _pack(*_totals(links[here], times[here]))))
            types = [pa.int64(), kind, *[pa.int64()] * 3, pa.string(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = [c.split()[0] for c in _OUT.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                ids = encoders.encode(text) if text else None
                if ids is None:
                    documents.append((row, doc_id, 0, 0, 0, None))
                    continue
                a, b = ids
                at_a, at_b = align(a, b, encoders.size_a, encoders.size_b)
                documents.append((row, doc_id, len(a), len(b), len(at_a), writer.write(a, b, at_a, at_b)))
                pairs.append((b[at_b].astype(np.int64) << 32) | a[at_a])
                rows.append(row)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield flush(kind)
                    documents, pairs, rows, size = [], [], [], 0
            if documents and len(documents) >= 4096:
                yield flush(kind)
                documents, pairs, rows, size = [], [], [], 0
        if documents:
            yield flush(kind)

    return run


def merged(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pair, count) of all runs together, in order. The heap holds the last pair of each run's piece at hand."""
    rows = [_unpack(r, 2) for r in runs]
    at = [0] * len(rows)
    heap = [(int(r[0, min(CHUNK, r.shape[1]) - 1]), i) for i, r in enumerate(rows) if r.shape[1]]
    heapq.heapify(heap)
    while heap:
        bound, _ = heap[0]
        # Up to the least of these, every pair is at hand, whichever run has it.
        keys, counts = [], []
        for i, r in enumerate(rows):
            end = at[i] + int(np.searchsorted(r[0, at[i] : at[i] + CHUNK], bound, side="right"))
            keys.append(r[0, at[i] : end])
            counts.append(r[1, at[i] : end])
            at[i] = end
        while heap and heap[0][0] <= bound:
            _, i = heapq.heappop(heap)
            if at[i] < rows[i].shape[1]:
                heapq.heappush(heap, (int(rows[i][0, min(at[i] + CHUNK, rows[i].shape[1]) - 1]), i))
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        by = np.argsort(keys, kind="stable")
        yield _totals(keys[by], counts[by])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run of counts per part and slot, from rows sorted by these; the third column tells if a pair is its second side's commonest."""

    def close() -> pa.RecordBatch:
        keys, counts = (np.concatenate(c) for c in zip(*merged(runs)))
        side = keys >> 32
        new = np.append(True, side[1:] != side[:-1])
        best = np.maximum.reduceat(counts, np.flatnonzero(new))[np.cumsum(new) - 1] == counts
        columns = [pa.array([key[0]], pa.int32()), pa.array([_pack(keys, counts)], pa.binary()), pa.array([_pack(keys, counts, best)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["part", "counts", "known"])

    key, runs = None, []
    for batch in batches:
        for part, slot, run in zip(*(c.to_pylist() for c in batch.columns)):
            if runs and (part, slot) != key:
                yield close()
                runs = []
            key = part, slot
            runs.append(run)
    if runs:
        yield close()


def _pair_counts(runs: DataFrame) -> DataFrame:
    """(part, known): all pairs of each part with their counts, from runs (part, counts)."""
    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        slots = -(-most // FAN_IN)
        slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(slots, 1))).alias("slot")
        dealt = runs.select("part", slot, "counts").repartition("part", "slot").sortWithinPartitions("part", "slot")
        runs = stored(dealt.mapInArrow(_merge, "part int, counts binary, known binary"))
        if slots <= 1:
            return runs.select("part", "known")


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a part's pairs give to each document, from the part's counts and then its runs of records."""
    for batch in batches:
        out = []
        for known, rows, records in zip(*(batch.column(c) for c in ("known", "rows", "records"))):
            if known.is_valid:
                pairs, counts, best = _unpack(known.as_py(), 3)
                continue
            links, owner, times = _unpack(records.as_py(), 3)
            at = np.searchsorted(pairs, links)
            rows = np.asarray(rows.values)
            sums, bests = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            np.add.at(sums, owner, counts[at] * times)
            np.add.at(bests, owner, best[at] * times)
            out.append((rows, bests, sums))
        columns = [pa.array(np.concatenate(c)) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, names=["row", "n_best", "count_sum"])


def _contributions(runs: DataFrame, known: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) per document, from its records in all parts."""
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    tasks = max(1, -(-most // RUNS_PER_TASK))
    slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)).alias("slot")
    records = runs.select("part", slot, F.lit(None).cast("binary").alias("known"), "rows", "records")
    heads = known.select(
        "part",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("slot"),
        "known",
        F.lit(None).cast("array<long>").alias("rows"),
        F.lit(None).cast("binary").alias("records"),
    )
    dealt = heads.unionByName(records).repartition("part", "slot").sortWithinPartitions("part", "slot", F.col("known").isNull())
    given = dealt.select("known", "rows", "records").mapInArrow(_contribute, "row long, n_best long, count_sum long")
    return given.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str, groups: Callable[[Column], Column] = lambda g: g) -> DataFrame:
    """Per document: doc_id, n_a and n_b tokens, n_groups, n_links, n_best, count_sum and groups.

    ``byte_model`` and ``piece_model`` are tokenizer files. Both sides encode a space and
    the text. ``groups`` lists each group's ids, as in a1,a2|b1;a3|b2; pass a function of
    the column to store less than all of it. n_best counts the links whose pair is the
    commonest of its second token, ties included, and count_sum adds the counts of all its
    links. Texts that are NULL, empty or not spelled out by either side have zeros and no groups.
    """
    with open(byte_model, encoding="utf-8") as f, open(piece_model, "rb") as g:
        encode = _encode(f.read(), g.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    out = rows.mapInArrow(encode, _OUT.format(kind=kind)).withColumn("groups", groups(F.col("groups")))
    encoded = stored(out)
    runs = encoded.filter("part is not null").select("part", "rows", "records", "counts")
    given = _contributions(runs, _pair_counts(runs.select("part", "counts")))
    documents = encoded.filter("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "groups")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return documents.join(given, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *zero, "groups")


def document_alignments(spark, source_dir: str) -> DataFrame:
    """Alignment of every document under the tokenizers in TOKENIZER_DIR, with a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), *files, groups=lambda g: F.sha2(g, 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.coalesce("groups", F.lit("")).alias("groups_sha256"))
