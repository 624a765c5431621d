"""Near-duplicate documents from bottom-k sketches of their word shingles.

A document's sketch holds the k smallest fingerprints of its distinct five-word
shingles, all from one hash function. The steps:

1. documents with equal shingle sets collapse into one class;
2. each retained value gets an inverted list of the classes that hold it. Two
   similar sets share most of what they retain, so a class may leave out its
   commonest values, all but one of the number that a similar set must share,
   and still meet every similar class in some list. This keeps passages that
   thousands of documents quote from making candidates. Small sketches find the
   classes that share anything rare; large ones, complete for most texts, then
   make the lists of those few;
3. each class is first compared with the likely original among the holders of its
   few smallest values: the one whose values are commonest. That connects most
   copies at a few comparisons each, and lists within one component are done;
4. within the other lists, members are compared with a few pivots, not with each
   other, again beginning with the likely original. Pivots leave the list
   afterwards, and a list ends when the members left are already connected.
   Lists that go on get more pivots in each pass, until every pair is covered.
   Similar sets share at least three sevenths of their sizes' sum. The rarest of
   the values that they share has at least as many commoner ones before it in
   either set, so its place in a set bounds the size of the partners that it can
   lead to (``reach``). Copies edited too much, and texts that quote one passage
   at length, then meet few partners or none;
5. the sketch of the union of two sets estimates their similarity and drops
   clear misses; the others are confirmed on their full shingle sets.

Links then form components. No list, candidate or group is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.llm.tables import discard, stored
from clvflow.llm.words import mix, shingles, word_hashes
from clvflow.operators.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# Values retained by the small and the large sketch, and how many of them two
# sets of that similarity share but for odds of one in a million.
SKETCH, SHARED = 64, 30
LARGE_SKETCH, LARGE_SHARED = 1024, 701
# Smallest values by which a class first looks for its likely original.
FIRST_VALUES = 4
# Part of the sum of their sizes that two sets of that similarity share.
SHARED_OF_SUM = SIMILARITY / (1 + SIMILARITY)
# Ids or values that one broadcast may hold; larger tables are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

_SKETCH_SCHEMA = "id long, n_shingles long, set_a long, set_b long, sketch array<long>"


def _smallest(s: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` of the sorted shingles, halved: as signed numbers they keep their order."""
    return (s[:size] >> np.uint64(1)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            s = shingles(word_hashes(text.as_py()), SHINGLE_WORDS)
            marks = mix(s ^ np.uint64(0x5BD1E995)).sum(), mix(s + np.uint64(0x27D4EB2F)).sum()
            rows.append((len(s), *np.array(marks, dtype=np.uint64).view(np.int64), _smallest(s, SKETCH)))
        size, a, b, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(size, pa.int64()),
                pa.array(a, pa.int64()),
                pa.array(b, pa.int64()),
                pa.array(kept, pa.list_(pa.int64())),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "sketch"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the similarity."""
    for batch in batches:
        keep, last, first = [], None, None
        for text_a, text_b in zip(batch.column(2), batch.column(3)):
            text_a, text_b = text_a.as_py(), text_b.as_py()
            if text_a != last:
                last, first = text_a, shingles(word_hashes(text_a), SHINGLE_WORDS)
            second = shingles(word_hashes(text_b), SHINGLE_WORDS)
            both = len(np.intersect1d(first, second, assume_unique=True))
            keep.append(both > 0 and both >= SIMILARITY * (len(first) + len(second) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _large_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, kept = [], []
        for text in batch.column(1):
            s = shingles(word_hashes(text.as_py()), SHINGLE_WORDS)
            sizes.append(len(s))
            kept.append(_smallest(s, LARGE_SKETCH))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(kept, pa.list_(pa.int64())),
            ],
            names=["id", "n_shingles", "sketch"],
        )


def _bounded(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _inverted_lists(classes: DataFrame, share: Column, made: list[str]) -> DataFrame:
    """(value, id, rank, n_shingles, place) for the retained values that a class has in common with others.

    ``place`` counts the class's values from the commonest on. ``share`` is the
    part of its values that a class must share with a similar one; all but one of
    that many are left out, the commonest first. The lower a class's ``rank``, the
    more others hold its values: an original comes before its edited copies.
    """
    must = F.ceil(F.size("sketch") * share - 1e-6)  # less what rounding may add
    held = classes.select("id", "n_shingles", must.alias("_must"), F.explode("sketch").alias("value"))
    common = stored(held.groupBy("value").agg(F.count(F.lit(1)).alias("_df")).filter(F.col("_df") > 1), made)
    commonest_first = Window.partitionBy("id").orderBy(F.desc("_df"), "value")
    return (
        held.join(_bounded(common), "value")
        .withColumn("place", F.row_number().over(commonest_first))
        .withColumn("rank", -F.sum("_df").over(Window.partitionBy("id")))
        .filter(F.col("place") >= F.col("_must"))
        .select("value", "id", "rank", "n_shingles", "place")
    )


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose union sketch does not rule the similarity out."""
    one = classes.select(F.col("id").alias("a"), F.col("sketch").alias("_sa"))
    two = classes.select(F.col("id").alias("b"), F.col("sketch").alias("_sb"))
    union = F.slice(F.sort_array(F.array_union("_sa", "_sb")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect("_sa", "_sb"), F.col("_u")))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .withColumn("_u", union)
        .filter(both >= F.size("_u") * F.lit(SHARED / SKETCH))
        .select("a", "b")
    )


def _named_in(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` that the stored ``pairs`` name, so that joins move no others."""
    return table.join(_bounded(pairs.select(F.explode(F.array("a", "b")).alias("id"))), "id", "left_semi")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    pairs = stored(pairs)
    pairs = stored(_plausible(pairs, _named_in(pairs, classes)))
    named = _named_in(pairs, texts)
    return stored(
        pairs.join(named.toDF("a", "_ta"), "a")
        .join(named.toDF("b", "_tb"), "b")
        .select("a", "b", "_ta", "_tb")
        .mapInArrow(_similar, "a long, b long")
    )


def _near_in_size(one: Column, other: Column) -> Column:
    """Whether sets of these sizes can reach the similarity."""
    return F.least(one, other) >= SIMILARITY * F.greatest(one, other)


def _likely_originals(classes: DataFrame) -> DataFrame:
    """Each class beside the lowest-ranked holder of each of its few smallest values."""
    held = classes.select("id", "rank", "n_shingles", F.explode(F.slice("sketch", 1, FIRST_VALUES)).alias("value"))
    lowest = held.groupBy("value").agg(F.min(F.struct("rank", "id", "n_shingles")).alias("_o"))
    other = F.col("_o.id")
    pairs = held.join(lowest, "value").filter((F.col("id") != other) & _near_in_size(F.col("n_shingles"), F.col("_o.n_shingles")))
    return pairs.select(F.least(other, "id").alias("a"), F.greatest(other, "id").alias("b")).distinct()


def _open_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``lists`` with each member's component so far (``part``), less what no longer matters.

    That is lists within one component, and members whose reach ends below the
    smallest set of their list. ``main`` marks the component of the likely original.
    """
    rows = lists.join(roots, "id", "left")
    rows = rows.select("value", "id", "rank", "n_shingles", "reach", F.coalesce("_root", "id").alias("part"))
    spread = rows.groupBy("value").agg(
        F.min("part").alias("_lo"),
        F.max("part").alias("_hi"),
        F.min("n_shingles").alias("_least"),
        F.min(F.struct("rank", "id", "part")).alias("_first"),
    )
    spread = spread.filter(F.col("_lo") < F.col("_hi")).select("value", "_least", F.col("_first.part").alias("_main"))
    live = rows.join(spread, "value").filter(F.col("reach") >= F.col("_least"))
    return live.select(*rows.columns, (F.col("part") == F.col("_main")).alias("main")).checkpoint()


def _components(classes: DataFrame, texts: DataFrame, lists: DataFrame) -> DataFrame:
    """(id, _root) of every class that confirmed links connect to a smaller id."""
    links = _confirmed(_likely_originals(classes), classes, texts)
    roots = components(links, "a", "b").toDF("id", "_root")
    active, pivots = _open_lists(lists, roots), 1
    while not active.isEmpty():
        slot = F.pmod(F.xxhash64("id"), F.lit(pivots))
        # The first pivot is the likely original; later ones come from outside its component, so that soon no others are left.
        inside = F.lit(False) if pivots == 1 else F.col("main")
        chosen = active.groupBy("value", slot.alias("_slot")).agg(
            F.min(F.struct(inside.alias("inside"), "rank", "id", "part", "n_shingles", "reach")).alias("_p")
        )
        chosen = chosen.select("value", F.col("_p.id").alias("a"), "_p")
        size, pivot_size = F.col("n_shingles"), F.col("_p.n_shingles")
        may_match = (F.col("reach") >= pivot_size) & (F.col("_p.reach") >= size) & _near_in_size(size, pivot_size)
        pairs = (
            active.join(chosen, "value")
            .filter((F.col("id") != F.col("a")) & (F.col("part") != F.col("_p.part")) & may_match)
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b"))
            .distinct()
        )
        links = _confirmed(pairs, classes, texts)
        if not links.isEmpty():
            known = roots.select(F.col("_root").alias("a"), F.col("id").alias("b"))
            roots = components(known.unionByName(links), "a", "b").toDF("id", "_root")
        rest = active.join(chosen.select("value", F.col("a").alias("id")), ["value", "id"], "left_anti")
        active = _open_lists(rest.drop("part", "main"), roots)
        pivots *= 16
    return roots


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id that
    links reach, its own included) and kept (whether it is that smallest id).

    Words are runs of bytes other than white space, with A-Z in lower case. A
    document of fewer than five words is one shingle; NULL, empty and blank
    texts have none and link with nothing. Ids must be filled and unique.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    first: list[str] = []
    with_sketch = stored(source.mapInArrow(_sketches, _SKETCH_SCHEMA), first)
    # Only classes need their sketches from here on.
    sketched = stored(with_sketch.drop("sketch"))
    same = ["n_shingles", "set_a", "set_b"]
    groups = sketched.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"))
    all_classes: list[str] = []
    reps = groups.select(F.col("rep").alias("id"))
    classes = stored(with_sketch.join(reps, "id", "left_semi").select("id", "n_shingles", "sketch"), all_classes)
    discard(docs.sparkSession, first)
    made: list[str] = []
    sharing = stored(_inverted_lists(classes, F.lit(SHARED / SKETCH), made).select("id").distinct(), made)
    texts = stored(source.join(_bounded(sharing), "id", "left_semi"))
    discard(docs.sparkSession, made)
    # Sets up to three quarters of a large sketch meet only sets that are complete too.
    complete = F.col("n_shingles") <= int(SIMILARITY * LARGE_SKETCH)
    share = F.when(complete, F.lit(SIMILARITY)).otherwise(F.lit(LARGE_SHARED / LARGE_SKETCH))
    reach = F.when(complete, F.floor(F.col("place") / F.lit(SHARED_OF_SUM) - F.col("n_shingles") + 1e-6)).otherwise(2**62)
    large = stored(texts.mapInArrow(_large_sketches, "id long, n_shingles long, sketch array<long>"), made)
    lists = stored(_inverted_lists(large, share, made).withColumn("reach", reach.cast("long")).drop("place"))
    discard(docs.sparkSession, made)
    listed = _bounded(stored(lists.select("id", "rank").distinct()))
    classes = stored(classes.join(listed, "id"))
    discard(docs.sparkSession, all_classes)
    roots = _components(classes, texts, lists).toDF("rep", "_root")
    found = groups.join(roots, "rep", "left").select(*same, F.coalesce("_root", "rep").alias("_component"))
    component = F.coalesce("_component", "id")
    return sketched.join(found, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def near_duplicate_groups(spark, source_dir: str) -> DataFrame:
    """Near-duplicate components over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
