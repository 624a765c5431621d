"""Dimension and fact stored by customer, so that reports per customer read matching parts of both.

Both tables are Spark bucketed tables with the same number of parts: a customer's rows
lie in the part of the same number in each. Sums per customer and their join to the
dimension then need no shuffle, however large the fact is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.plans.marts import build_dim, build_fct, clv_report
from clvflow.sources.tables import new_run_id, output_dir

# Parts of each table. At 100 TB, choose it so that a part of the fact stays at a few GB.
PARTS = 64

# A fact part this many times the mean holds a hot customer; see :func:`read_fact`.
UNEVEN = 8

DIM, FACT = "dim_customers_by_customer", "fct_orders_by_customer"


def publish_by_customer(spark: SparkSession, dim: DataFrame, fct: DataFrame, folder: str, parts: int = PARTS) -> dict[str, str]:
    """Store both tables in ``parts`` parts by customer id; return the folder of each.

    Both are written whole before the catalog names move to them, so a failed run leaves
    the earlier tables in place, and a rerun with another number of parts keeps nothing of
    them. Each run has folders of its own; earlier ones are left for a retention job. The
    rebalance hint gives large parts several files, written by several tasks.
    """
    run = new_run_id()
    folders = {name: f"{folder}/{run}/{name}" for name in (DIM, FACT)}
    for name, rows in ((DIM, dim), (FACT, fct)):
        dealt = rows.hint("rebalance", parts, F.col("customer_id"))
        dealt.write.bucketBy(parts, "customer_id").sortBy("customer_id").option("path", folders[name]).saveAsTable(f"{name}_{run}")
    for name in folders:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {name}_{run} RENAME TO {name}")
    return folders


def part_of(parts: int) -> F.Column:
    """Number of the part that holds a row."""
    return F.pmod(F.hash("customer_id"), F.lit(parts))


def read_fact(spark: SparkSession, folder: str, parts: int) -> DataFrame:
    """The stored fact for sums per customer.

    One task reads a whole part, which suits even parts. Where a hot customer fills one
    part, the files are read in ordinary splits instead: tasks add up their own rows, and
    only these sums are shuffled.
    """
    sizes = spark.read.parquet(folder).groupBy(part_of(parts)).count()
    largest, rows = sizes.agg(F.max("count"), F.sum("count")).first()
    if rows and largest > UNEVEN * max(rows / parts, 1):
        return spark.read.parquet(folder)
    return spark.table(FACT)


def run_clv_report_by_customer(spark: SparkSession, source_dir: str, parts: int = PARTS) -> DataFrame:
    """Store both tables by customer and make the lifetime value report from them alone."""
    dim, fct = build_dim(spark, source_dir), build_fct(spark, source_dir)
    folders = publish_by_customer(spark, dim, fct, output_dir(spark, "by_customer"), parts)
    return clv_report(spark.table(DIM), read_fact(spark, folders[FACT], parts))
