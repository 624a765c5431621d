"""Intermediate tables shared by all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clvflow.sources.tables import remove_own_dir, shared_dir

# Lets a query remove its shuffle files when it ends, instead of when the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """``df`` written as Parquet under the cluster's checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and Catalyst
    knows their true size. Each call takes a folder of its own and adds it to ``made``.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark, made: list[str]) -> None:
    """Remove the folders that :func:`stored` added to ``made``, once nothing reads them any more."""
    while made:
        remove_own_dir(spark, made.pop())
