"""Token ids of whole texts in ORC files, in ascending order of document id.

ORC stores integers with run-length encoding in stripes, with an index entry
for every few thousand rows and a Bloom filter over doc_id, so tasks read
stripes in parallel and a lookup by id skips what cannot hold it.

Texts are cut where white space follows a word. No byte-level token crosses such a place,
so each different piece goes through the tokenizer about once per worker, not once per
occurrence.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.running_totals import add_running_total
from clvflow.llm.tables import stored
from clvflow.llm.words import span_hashes
from clvflow.sources.tables import shared_dir

END = 0
# Different pieces whose ids a worker keeps from task to task.
KEPT_PIECES = 1_500_000
# Pieces that go through the tokenizer at once; its results are much larger than the ids.
PIECES_AT_ONCE = 4096
BATCH_BYTES = 4_000_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

_WHITE = bytes([0x20, *range(0x09, 0x0E)])
# Marks that always begin a new word after a letter. Special tokens have none of them.
_MARKS = b".,;:!?'\"()-"
# What a byte may begin, as bits: white space 1, a mark 2.
_BEGINS = bytes((b in _WHITE) + 2 * (b in _MARKS) for b in range(256))
# After which bytes it may: white space after other ASCII, a mark after a letter. White space may also
# stand after a letter or mark from U+00C0 to U+07FF, whose first byte has bit 4.
_ENDS = bytes((b < 0x80 and b not in _WHITE) + 2 * (b in string.ascii_letters.encode()) + 4 * (0xC3 <= b < 0xE0) for b in range(256))
# Random 64-bit value per byte, the same in every process.
_VALUE = np.random.Generator(np.random.PCG64(7_08)).integers(1, 2**63, 256, dtype=np.uint64)


def piece_starts(data: bytes) -> np.ndarray:
    """Offsets where white space or a mark follows a word, which no byte-level token crosses."""
    begins, ends = (np.frombuffer(data.translate(table), np.uint8) for table in (_BEGINS, _ENDS))
    cut = begins[1:] & ends[:-1]
    cut[1:] |= begins[2:] & (ends[:-2] >> 2)
    return np.flatnonzero(cut != 0) + 1


class KnownPieces:
    """Ids of pieces in flat arrays, found by the pieces' sorted hashes."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # Bytes that each id stands for: a byte-level token has one character per byte.
        width = {i: len(token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        width |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.width = np.zeros(max(width) + 1, np.int64)
        self.width[list(width)] = list(width.values())
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids per text."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, size.sum()), size

    def _new_ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_ids`, for pieces that go through the tokenizer as one text where no token can cross their edges."""
        data = b"".join(pieces)
        ends = np.cumsum([len(p) for p in pieces])
        apart = ~np.isin(ends, piece_starts(data))  # pieces that the next one could change
        edges = [0, *ends[apart].tolist()]
        ids, _ = self._ids([data[a:b].decode() for a, b in zip(edges[:-1], edges[1:])])
        reach = np.cumsum(self.width[ids])
        last = np.searchsorted(reach, ends)
        if len(reach) and reach[-1] == len(data) and (reach[last] == ends).all():
            return ids, np.diff(last + 1, prepend=0)
        return self._ids([p.decode() for p in pieces])  # the vocabulary lacks some bytes

    def _add(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Append pieces and their ids; the keys are sorted later."""
        found = [self._new_ids(pieces[i : i + PIECES_AT_ONCE]) for i in range(0, len(pieces), PIECES_AT_ONCE)]
        size = np.concatenate([n for _, n in found])
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.keys = np.concatenate([self.keys, keys])

    def encode(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and the number of ids per piece."""
        which, keys = pd.factorize(span_hashes(data, starts, ends, _VALUE))
        if len(self.keys) > KEPT_PIECES:
            self._forget()  # common pieces soon come back
        known = len(self.keys)
        at = np.searchsorted(self.keys, keys)
        there = at < known
        there[there] = self.keys[at[there]] == keys[there]
        missing = np.flatnonzero(~there)
        if len(missing):
            some = np.empty(len(keys), np.int64)  # a place of each different piece
            some[which] = np.arange(len(which))
            spans = zip(starts[some[missing]].tolist(), ends[some[missing]].tolist())
            self._add(keys[missing], [data[a:b] for a, b in spans])
            at[missing] = known + np.arange(len(missing))
        at = at[which]
        size = self.size[at]
        begins = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.first[at] - begins, size) + np.arange(size.sum())]
        if len(missing):
            by = np.argsort(self.keys, kind="stable")
            self.keys, self.first, self.size = self.keys[by], self.first[by], self.size[by]
        return ids, size


def _encode(texts: pa.Array, known: KnownPieces) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, END after each, and the number of ids per text."""
    parts = [t.as_py() for t in texts]
    data = b"".join(parts)
    edges = np.append(0, np.cumsum([len(p) for p in parts]))
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[edges] = True
    if data:
        begins[piece_starts(data)] = True
    starts = np.flatnonzero(begins[:-1])
    ids, size = known.encode(data, starts, np.append(starts[1:], len(data)))
    bounds = np.append(0, np.cumsum(size))[np.searchsorted(starts, edges)]
    return np.insert(ids, bounds[1:], np.int32(END)), np.diff(bounds) + 1


# One per tokenizer, kept by a worker process from task to task.
_KNOWN: dict[int, KnownPieces] = {}


def _tokenize(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        name = zlib.crc32(tokenizer_json.encode())
        if name not in _KNOWN:
            _KNOWN[name] = KnownPieces(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            group = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64)) // BATCH_BYTES
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for first, last in zip(edges[:-1], edges[1:]):
                if first == last:
                    continue
                ids, counts = _encode(texts.slice(first, last - first), _KNOWN[name])
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                part = batch.slice(first, last - first)
                columns = [part.column("doc_id"), part.column("part"), pa.ListArray.from_arrays(offsets, pa.array(ids))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "ids"])

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write doc_id, part and ids of every document as ORC files under ``path``.

    Files hold ascending ranges of doc_id (NULL first) and are sorted inside;
    ``part`` is the range's number. NULL texts count as empty: the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ranges.withColumn("part", F.spark_partition_id())
    rows.mapInArrow(_tokenize(tokenizer_json), "doc_id long, part int, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, at = np.asarray(lists.flatten(), dtype="<u4"), np.asarray(lists.offsets) - lists.offsets[0].as_py()
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(at), pa.int64()), pa.array(crc, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "n_tokens", "ids_crc32"])


def token_file_summary(files: DataFrame) -> DataFrame:
    """Per document of written token files: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    # Stored, as the running total needs these few columns twice and the ids once.
    rows = stored(files.select("doc_id", "part", "ids").mapInArrow(_digest, "doc_id long, part int, n_tokens long, ids_crc32 long"))
    rows = rows.withColumn("_all", F.lit(0))
    placed = add_running_total(rows, ["_all"], "part", ["doc_id", "ids_crc32", "n_tokens"], "n_tokens", "start")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark, source_dir: str) -> DataFrame:
    """Write the token files of the whole documents table, read them back and summarize them."""
    path = f"{shared_dir(spark)}/token_files/{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file, path)
    return token_file_summary(spark.read.orc(path))
