"""Remove every passage that also stands elsewhere, from suffix arrays built shard by shard.

A passage is a string of LENGTH bytes; every byte that some repeated passage covers goes.

1. Each passage names a seed: of the strings of half its length inside it, the one
   with the least hash. Equal passages name equal seeds, and neighbours mostly share
   one. Runs of passages with one seed become small rows: position, seed and digest.
2. Seeds that occur once lead to no copy. Where all runs of a seed have one digest,
   they are copies of each other. Neither needs any text.
3. Runs that have their seed in common but not all their text are sent to the seed's
   shard, one copy of each. The shard's suffix array and the common prefixes of
   neighbours in it show which passages stand there twice.
4. A seed with very many different runs is spread over several shards. These give up
   their different passages as sorted digests, which are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.sorted_batches import key_blocks
from clvflow.llm.suffix_array import CLOSE, END, common_prefixes, leading_bytes, suffix_array
from clvflow.llm.tables import stored
from clvflow.llm.words import mix
from clvflow.operators.currency import broadcast_if_small

LENGTH = 400
SEED = LENGTH // 2
# Passages whose seeds are found at once, and most that one run has.
BLOCK_BYTES = 1 << 19
RUN = 4096
# Text of one suffix array, and different runs of a seed that one shard takes.
SHARD_BYTES = 1 << 20
SHARD_RUNS = 1500


def _windows(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED bytes from each position on."""
    h, size = mix(leading_bytes(data)[: len(data) - 7]), 8
    while size < SEED:
        step = min(size, SEED - size)
        h = mix(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
        size += step
    return h


def _runs(data: bytes, lengths: list[int]) -> tuple[np.ndarray, ...]:
    """Start, number of passages and seed of each run in ``data``, texts of ``lengths`` bytes on end,
    and whether the seed may occur twice in the run."""
    hashes = _seed_hashes(np.frombuffer(data, np.uint8))
    width = LENGTH - SEED + 1
    seeds = _windows(hashes, width, np.minimum)
    new = np.ones(len(seeds) + 1, dtype=bool)
    new[1:-1] = seeds[1:] != seeds[:-1]
    ends = np.cumsum(lengths)
    inside = np.ones(len(seeds) + 1, dtype=bool)
    inside[-1] = False
    for end in ends[:-1]:
        # Passages that would reach into the next text.
        new[[end - LENGTH + 1, end]] = True
        inside[end - LENGTH + 1 : end] = False
    start = np.flatnonzero(new)
    size = np.diff(start)
    start = start[:-1]
    start, size = start[inside[start]], size[inside[start]]
    if len(size) and size.max() > RUN:
        parts = -(-size // RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * RUN
        size = np.minimum(RUN, np.repeat(size, parts) - nth * RUN)
    # A place is a seed of some passage when no passage over it has a greater least hash.
    most = _windows(np.pad(seeds, width - 1), width, np.maximum)
    places = np.sort(hashes[hashes == most])
    twice = np.unique(places[1:][places[1:] == places[:-1]])
    return start, size, seeds[start], np.isin(seeds[start], twice)


def _blocks(rows: pa.Array, texts: pa.Array) -> Iterator[tuple[list[int], list[int], bytes, list[int]]]:
    """Row numbers, offsets in their texts, joined bytes and lengths of text parts. Parts of one text overlap."""
    held, size = [], 0
    for row, text in zip(rows.to_pylist(), texts):
        if not text.is_valid or (whole := len(view := text.as_buffer())) < LENGTH:
            continue
        for at in range(0, whole - LENGTH + 1, BLOCK_BYTES):
            part = view.slice(at, min(BLOCK_BYTES + LENGTH - 1, whole - at)).to_pybytes()
            held.append((row, at, part))
            size += len(part)
            if size >= BLOCK_BYTES:
                row_numbers, offsets, parts = zip(*held)
                yield row_numbers, offsets, b"".join(parts), [len(p) for p in parts]
                held, size = [], 0
    if held:
        row_numbers, offsets, parts = zip(*held)
        yield row_numbers, offsets, b"".join(parts), [len(p) for p in parts]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, offsets, data, lengths in _blocks(batch.column("row"), batch.column("text")):
            start, size, seed, twice = _runs(data, lengths)
            begins = np.cumsum(lengths) - lengths
            part = np.searchsorted(begins, start, side="right") - 1
            view = memoryview(data)
            digest = b"".join(
                hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(start.tolist(), (start + size + LENGTH - 1).tolist())
            )
            columns = [np.array(rows)[part], np.array(offsets)[part] + start - begins[part], size, seed.view(np.int64), np.frombuffer(digest, np.int64), twice]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "at", "size", "seed", "digest", "twice"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run that needs comparing."""
    for batch in batches:
        runs = batch.column("runs")
        parent = pc.list_parent_indices(runs).to_pylist()
        flat = runs.flatten()
        texts = [t.as_buffer() for t in batch.column("text")]
        at, size = flat.field("at").to_pylist(), flat.field("size").to_pylist()
        step = 4096  # runs that one batch carries
        for i in range(0, len(at), step):
            cut = [texts[p].slice(a, n + LENGTH - 1).to_pybytes() for p, a, n in zip(parent[i : i + step], at[i : i + step], size[i : i + step])]
            part = flat.slice(i, step)
            columns = [part.field(c) for c in ("shard", "parts", "seed", "digest", "copied")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=["shard", "parts", "seed", "digest", "copied", "text"])


def repeated_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For passages of the joined texts, each closed by CLOSE: the suffix array's places of whole
    passages, the class of equal ones at each, and the joined position there."""
    data = np.frombuffer(b"".join(t + bytes([CLOSE]) for t in texts) + bytes([END]), np.uint8)
    first = leading_bytes(data)
    order = suffix_array(data, first)
    classes = np.cumsum(common_prefixes(data, first, order) < LENGTH)
    ends = np.cumsum([len(t) + 1 for t in texts])
    whole = order + LENGTH < np.append(ends, 0)[np.searchsorted(ends, order, side="right")]
    return classes[whole], order[whole], ends


def _spans(starts: np.ndarray) -> list[int]:
    """First and past-the-end of each run of consecutive sorted numbers, on end."""
    edges = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.append(0, edges + 1)], starts[np.append(edges, len(starts) - 1)] + 1], axis=1).ravel().tolist()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages per run of a shard, and the different passages of seeds that have several shards."""
    for block in key_blocks(batches, "shard", "bytes", SHARD_BYTES):
        texts = block.column("text").to_pylist()
        classes, positions, ends = repeated_starts(texts)
        owner = np.searchsorted(ends, positions, side="right")
        begins = np.append(0, ends)[owner]
        new = np.append(True, classes[1:] != classes[:-1])
        number = np.cumsum(new) - 1
        members = np.bincount(number)
        again = members[number] > 1
        by = np.lexsort((positions[again], owner[again]))
        who, where = owner[again][by], (positions - begins)[again][by]
        bounds = np.searchsorted(who, np.arange(len(texts) + 1))
        spans = [_spans(where[a:b]) if b > a else [] for a, b in zip(bounds[:-1], bounds[1:])]
        marks, places = [[] for _ in texts], [[] for _ in texts]
        split = np.asarray(block.column("parts")) > 1
        copied = np.asarray(block.column("copied"))
        if split.any():
            for i in np.flatnonzero(new & split[owner]).tolist():
                text, at = owner[i], int(positions[i] - begins[i])
                digest = hashlib.blake2b(texts[text][at : at + LENGTH], digest_size=8).digest()
                marks[text].append(int.from_bytes(digest, "little", signed=True))
                # Passages known to be repeated only answer for others.
                places[text].append(-1 if again[i] or copied[text] else at)
        columns = [block.column("seed").combine_chunks(), block.column("digest").combine_chunks()]
        columns += [pa.array(spans, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["seed", "digest", "spans", "marks", "places"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that other shards have too. A shard gives each passage once, so two equal digests mean two shards."""
    for block in key_blocks(batches, "mark", "one", 1 << 18):
        marks = np.asarray(block.column("mark"))
        shards = np.searchsorted(marks, marks, side="right") - np.searchsorted(marks, marks)
        found = block.filter(pa.array((shards > 1) & (np.asarray(block.column("place")) >= 0)))
        yield from found.select(["seed", "digest", "place"]).to_batches()


def _shared_runs(texts: DataFrame) -> DataFrame:
    """(row, at, size, spans): the runs with repeated passages, and which of their passages these are (NULL: all)."""
    runs = stored(texts.mapInArrow(_find_runs, "row long, at long, size long, seed long, digest long, twice boolean"))
    n = F.count(F.lit(1))
    live = runs.groupBy("seed").agg(n.alias("_n"), F.max("twice").alias("_twice")).filter("_n > 1 or _twice").select("seed")
    runs = stored(runs.join(broadcast_if_small(stored(live)), "seed"))
    different = runs.groupBy("seed", "digest").agg(n.alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("row", "at", "size")).alias("first"))
    different = stored(different)
    seeds = different.groupBy("seed").agg(n.alias("variants"), F.min("copies").alias("_fewest"), F.max("twice").alias("_twice"))
    # Text is needed unless all variants have copies, or the only run can't repeat itself.
    seeds = seeds.filter("_fewest = 1 and (variants > 1 or _twice)").select("seed", "variants")
    parts = F.ceil(F.col("variants") / SHARD_RUNS)
    shard = F.xxhash64("seed", F.pmod("digest", parts))
    unclear = different.join(seeds, "seed").select(
        F.col("first.row").alias("row"),
        F.struct("first.at", "first.size", shard.alias("shard"), parts.alias("parts"), "seed", "digest", (F.col("copies") > 1).alias("copied")).alias("run"),
    )
    needed = unclear.groupBy("row").agg(F.collect_list("run").alias("runs"))
    schema = "shard long, parts long, seed long, digest long, copied boolean, text binary"
    cut = texts.join(stored(needed), "row").select("text", "runs").mapInArrow(_cut, schema)
    shards = cut.withColumn("bytes", F.octet_length("text")).repartition("shard").sortWithinPartitions("shard")
    compared = stored(shards.mapInArrow(_compare, "seed long, digest long, spans array<int>, marks array<long>, places array<int>"))

    pairs = F.inline(F.arrays_zip(F.col("marks").alias("mark"), F.col("places").alias("place")))
    marks = compared.select("seed", "digest", pairs).toDF("seed", "digest", "mark", "place").withColumn("one", F.lit(1))
    merged = marks.repartition("mark").sortWithinPartitions("mark").mapInArrow(_merge, "seed long, digest long, place int")
    across = merged.select("seed", "digest", F.array("place", F.col("place") + 1).alias("spans"))
    within = compared.filter(F.size("spans") > 0).select("seed", "digest", "spans")
    found = within.unionByName(across).groupBy("seed", "digest").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    copied = different.filter("copies > 1").select("seed", "digest", F.lit(None).cast("array<int>").alias("spans"))
    single = different.filter("copies = 1").select("seed", "digest").join(found, ["seed", "digest"])
    return runs.join(stored(copied.unionByName(single)), ["seed", "digest"]).select("row", "at", "size", "spans")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its removed spans."""
    for batch in batches:
        rest, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = text.as_py() or b""
            spans = []
            if runs.is_valid:
                flat = runs.values
                at, size = np.asarray(flat.field("at")), np.asarray(flat.field("size"))
                lists = flat.field("spans")
                whole = np.asarray(pc.is_null(lists))
                inner = np.asarray(lists.flatten(), dtype=np.int64).reshape(-1, 2)
                offset = at[np.asarray(pc.list_parent_indices(lists), dtype=np.int64)[::2]]
                first = np.concatenate([at[whole], inner[:, 0] + offset])
                last = np.concatenate([(at + size)[whole], inner[:, 1] + offset]) + LENGTH - 1
                by = np.argsort(first)
                first, reach = first[by], np.maximum.accumulate(last[by])
                apart = np.flatnonzero(first[1:] > reach[:-1])
                spans = list(zip(first[np.append(0, apart + 1)].tolist(), reach[np.append(apart, len(reach) - 1)].tolist()))
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            rest.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, kind), pa.array(rest, pa.binary())], names=["doc_id", "removed", "rest"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, removed (spans of bytes, each with start and end) and rest (the remaining bytes).

    Texts are compared as UTF-8 bytes and as they were given, not as earlier removals
    leave them. No passage crosses texts; NULL counts as empty. Of copies none stays.
    Repeated rows are texts of their own, so they remove each other.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    runs = _shared_runs(texts.select("row", "text"))
    spans = runs.groupBy("row").agg(F.collect_list(F.struct("at", "size", "spans")).alias("runs"))
    joined = texts.join(stored(spans), "row", "left").select("doc_id", "text", "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_remove, f"doc_id {kind}, removed array<struct<start:long,end:long>>, rest binary")


def document_repeats(spark, source_dir: str) -> DataFrame:
    """Sizes of what is removed from every document, and the digest of what stays."""
    found = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("rest") + length).alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
