"""Copies of the dimension and the fact without personal data, for analysts outside.

A keyed hash (HMAC-SHA-256) of the customer id stands for the customer. Without the secret
it can't be traced back, not even by hashing every possible id.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.plans.marts import build_dim, build_fct, clv_report
from clvflow.sources.tables import new_run_id, output_dir, publish_tables

# Session setting with the secret. Spark blanks out settings with "secret" in their name where it lists them.
SECRET_SETTING = "spark.clvflow.pseudonym.secret"


def with_customer_key(df: DataFrame, secret: bytes) -> DataFrame:
    """``df`` with customer_key in place of customer_id: 64 hex digits, NULL for a NULL id.

    The secret travels as a row of data, not as a literal, so plans and event logs don't show it.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = [tuple(bytearray(b ^ x for b in block) for x in (0x36, 0x5C))]
    keyed = df.crossJoin(F.broadcast(df.sparkSession.createDataFrame(pads, "_inner binary, _outer binary")))
    inner = F.sha2(F.concat("_inner", F.col("customer_id").cast("string").cast("binary")), 256)
    key = F.sha2(F.concat("_outer", F.unhex(inner)), 256).alias("customer_key")
    return keyed.select(key, *[c for c in df.columns if c != "customer_id"])


def shared_customers(dim: DataFrame, secret: bytes) -> DataFrame:
    """customer_key and signup_month of every customer, in the order of the keys, which tells nothing of the ids."""
    months = dim.select("customer_id", F.date_trunc("month", "signup_date").cast("timestamp_ntz").alias("signup_month"))
    return with_customer_key(months, secret).orderBy("customer_key")


def shared_orders(fct: DataFrame, secret: bytes) -> DataFrame:
    """Every fact row under its customer_key; has_order_id stands for the order id."""
    rows = fct.withColumn("has_order_id", F.col("order_id").isNotNull()).drop("order_id")
    return with_customer_key(rows, secret)


def clv_report_from_shared(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The lifetime value report by customer_key, from the shared copies alone."""
    dim = customers.select(F.col("customer_key").alias("customer_id"), F.lit(None).cast("string").alias("full_name"), F.col("signup_month").alias("signup_date"))
    fct = orders.select(F.col("customer_key").alias("customer_id"), F.when(F.col("has_order_id"), 1).alias("order_id"), "usd_amount")
    return clv_report(dim, fct).drop("full_name").withColumnRenamed("customer_id", "customer_key")


def run_clv_report_pseudonymized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both copies and make the report from them.

    The secret comes from the session setting ``spark.clvflow.pseudonym.secret``. Without
    one, a random secret serves this run only, so its keys match no other run's.
    """
    setting = spark.conf.get(SECRET_SETTING, None)
    secret = setting.encode() if setting else secrets.token_bytes(32)
    copies = {
        "customers": shared_customers(build_dim(spark, source_dir), secret),
        "orders": shared_orders(build_fct(spark, source_dir), secret),
    }
    folder = output_dir(spark, "shared", new_run_id())
    publish_tables(spark, copies, {name: f"{folder}/{name}" for name in copies}, output_dir(spark, "staging"))
    return clv_report_from_shared(*[spark.read.parquet(f"{folder}/{name}") for name in copies])
