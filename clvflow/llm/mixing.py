"""Mix sources to target weights, counted in words.

Every document gets a random key from a hash. Within its source, documents are
sorted by that key in ranges, words are summed up in that order, and the source
is cut exactly where its budget ends. A source whose budget exceeds its size is
repeated in whole epochs first. Everything is DataFrame expressions, and reruns
give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.llm.running_totals import add_running_total, random_range
from clvflow.llm.tables import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Per source: source_size and its target in words.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size; what it leaves is shared again by weight. That ends at one common level
    of words per unit of weight, found from running sums over the sources, of
    which there is one row each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)) + 1)
    rows = totals.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("_level", F.col("_cap") / F.col("_w"))
    everything = Window.partitionBy()
    up_to = Window.orderBy("_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    above = F.sum("_w").over(everything) - F.sum("_w").over(up_to)
    rows = rows.withColumn("_budget", budget)
    rows = rows.withColumn("_full", F.sum("_cap").over(up_to) + F.col("_level") * above <= F.col("_budget"))
    taken = F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(everything)
    fair = (F.col("_budget") - taken) * F.col("_w") / F.nullif(open_weight, F.lit(0.0))
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least(fair, F.col("_cap")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words that the mix takes of it.

    Documents without text or words have size 0 and give nothing. Repeated rows
    count each. Documents without a source form a source of their own.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", text).alias("_key"),
        )
    )
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = sizes.select("doc_id", "size", "_key", name.alias("_source"), random_range("_key").alias("_range"))
    placed = add_running_total(rows, ["_source"], "_range", ["_key", "doc_id", "size"], "size", "_before")
    targets = source_targets(sizes, weights, share, most).select(name.alias("_source"), "source_size", "target")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return placed.join(targets, "_source").select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + cut).cast("long").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, its white space kept."""
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document comes once for each
    epoch that takes it, and the one at its source's cut holds only the words taken.

    Ids must be filled and unique; a document without words is in no mix.
    """
    plan = mix_plan(docs, weights, share, most).filter("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    epoch = F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1))
    rows = docs.join(plan, "doc_id").withColumn("_epoch", epoch)
    rows = rows.withColumn("_left", F.col("_taken") - F.col("_epoch") * F.col("_size"))
    text = F.when(F.col("_left") < F.col("_size"), first_words(F.col("text"), F.col("_left"))).otherwise(F.col("text"))
    return rows.withColumn("_text", text).select(*[F.col("_text").alias(c) if c == "text" else c for c in docs.columns])


def document_mix(spark, source_dir: str) -> DataFrame:
    """The words that the mix takes of each document of the whole table."""
    return mix_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
