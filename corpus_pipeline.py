"""Training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept and returns the same
columns; the last adds the shard. Stages are written and read back in between,
so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.llm.decontamination import contaminated
from clvflow.llm.languages import UNKNOWN, fit_languages, predict_languages
from clvflow.llm.mixing import mixed_documents
from clvflow.llm.near_duplicates import near_duplicates
from clvflow.llm.sharding import shard_documents
from clvflow.operators.currency import broadcast_if_small
from clvflow.sources.tables import shared_dir


# Columns that stages read; all others travel in one struct, so that they can have any name.
READ = ("doc_id", "text", "source")


def column(name: str) -> Column:
    """A column by its plain name, dots included."""
    return F.col(f"`{name}`")


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, source and a struct of the other columns."""
    others = [column(c) for c in docs.columns if c not in READ] or [F.lit(None).alias("none")]
    return docs.select(*READ, F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The named columns of packed ``rows``."""
    return [rows[c] if c in READ else rows["others"].getField(c).alias(c) for c in columns]


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a different doc_id in every row: rows without one, and all but one of those that share one, get a new id.

    New ids lie below zero and all given ones.
    """
    least = docs.agg(F.least(F.min("doc_id"), F.lit(0))).first()[0]
    whole = F.struct(*[column(c) for c in docs.columns]).alias("doc")
    rows = docs.select("doc_id", whole).withColumn("row", F.monotonically_increasing_id())
    shared = rows.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    shared = shared.filter("n > 1 or shared_id is null")
    joined = rows.join(broadcast_if_small(shared), F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
    own = F.col("n").isNull() | (F.col("shared_id").isNotNull() & (F.col("row") == F.col("first")))
    new = F.when(own, F.col("doc_id")).otherwise(F.lit(least - 1) - F.col("row"))
    return joined.select(*[(new if c == "doc_id" else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognizable language, fill in missing languages, and give every row an id of its own.

    Later stages tell documents apart by doc_id, so repeated rows are documents too.
    Where no document has a language to learn from, every text with a letter stays.
    """
    named = with_own_ids(docs)
    model = fit_languages(docs)
    if not model.languages:
        return named.filter(F.col("text").rlike(r"\p{L}"))
    rows = named.select(F.struct(*[column(c) for c in docs.columns if c != "text"]).alias("doc"), "text")
    rows = predict_languages(rows, model, keep=("doc", "text")).filter(F.col("lang_pred") != UNKNOWN)
    fields = {c: F.col("doc").getField(c) for c in docs.columns if c != "text"}
    fields |= {"text": F.col("text"), "lang": F.coalesce(fields["lang"], "lang_pred")}
    return rows.select(*[fields[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs.select("doc_id", "text")).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return _without(docs, contaminated(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*[column(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut the sources to their target weights."""
    mixed = mixed_documents(packed(docs))
    return mixed.select(*unpacked(mixed, docs.columns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards of near-equal bytes. An earlier column ``shard`` is replaced."""
    rows = shard_documents(packed(docs))
    return rows.select(*unpacked(rows, [c for c in docs.columns if c != "shard"]), "shard")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
