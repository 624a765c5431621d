"""Joins on hot keys: parts follow each key's number of rows, and no row is lost or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from clvflow.operators.skew import hot_keys, lookup_join


def test_no_part_of_a_hot_key_exceeds_its_share(spark):
    # Key 0 holds half of the rows, NULL a quarter, and 2500 keys one row each.
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 3, F.col("id"))
    facts = spark.range(10_000).select("id", key.alias("k"))
    found = {r["_hot_key"]: r["_parts"] for r in hot_keys(facts, "k", 0.01).collect()}
    assert found == {0: 50, None: 25}
    counted = facts.groupBy("k").count()
    assert {r["_hot_key"]: r["_parts"] for r in hot_keys(counted, "k", 0.01, rows="count").collect()} == found
    lookup = facts.select("k").distinct().withColumn("v", F.lit(1))
    for null_safe, matched in ((False, 7500), (True, 10_000)):
        joined = lookup_join(facts, lookup, "k", min_share=0.01, null_safe=null_safe)
        assert joined.count() == joined.select("id").distinct().count() == 10_000
        assert joined.filter("v = 1").count() == matched


def test_finding_hot_keys_needs_no_pass_of_its_own(spark):
    unread = spark.range(5).select(F.raise_error(F.lit("read")).cast("long").alias("k"))
    assert hot_keys(unread, "k").columns == ["_hot_key", "_parts"]
    assert hot_keys(spark.range(0), "id").collect() == []


def test_a_further_condition_chooses_among_rows_of_one_key(spark):
    facts = spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("at"))
    periods = spark.createDataFrame([(1, 10, 100, "a"), (1, 100, 200, "b")], "k int, since int, until int, v string")
    inside = (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    got = lookup_join(facts, periods, "k", also=inside).groupBy("v").count()
    assert {tuple(r) for r in got.collect()} == {("a", 90), ("b", 100), (None, 110)}
