"""Approximate distribution reports: distinct customers per month and value
and amount quantiles.

All three use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), built per task and merged in the final
aggregate, so their cost is one pass with a small fixed state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.functions.columns import year_month
from clvflow.operators.cleaning import valid_orders
from clvflow.plans.marts import build_dim, build_fct, clv_report
from clvflow.sources.tables import Sources

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

CLV_QUANTILES = (0.5, 0.9, 0.99)
AMOUNT_QUANTILES = (0.5, 0.95)


def approx_distinct_customers_by_month(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customer ids per order month (NULL month kept)."""
    return fct.groupBy(year_month("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")
    )


def _quantile_rows(values: F.Column, quantiles: tuple[float, ...]) -> F.Column:
    """(quantile, value) structs pairing each probability with its estimate."""
    return F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), values.alias("value"))


def approx_clv_quantiles(report: DataFrame, quantiles: tuple[float, ...] = CLV_QUANTILES) -> DataFrame:
    """Approximate quantiles of ``lifetime_value_usd`` over every report row."""
    est = F.percentile_approx("lifetime_value_usd", list(quantiles), QUANTILE_ACCURACY)
    return report.agg(_quantile_rows(est, quantiles).alias("_q")).select(F.inline("_q")).select(
        F.col("quantile").cast("double"), F.col("value").cast("double")
    )


def approx_amount_quantiles(orders: DataFrame, quantiles: tuple[float, ...] = AMOUNT_QUANTILES) -> DataFrame:
    """Approximate quantiles of the positive order amounts per exact currency text."""
    est = F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY)
    return (
        valid_orders(orders)
        .groupBy("currency")
        .agg(_quantile_rows(est, quantiles).alias("_q"))
        .select("currency", F.inline("_q"))
        .select("currency", F.col("quantile").cast("double"), F.col("value").cast("double"))
    )


# ---------------------------------------------------------------------------
# Runs over a source folder
# ---------------------------------------------------------------------------


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(build_fct(spark, source_dir))


def run_approx_clv_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    report = clv_report(build_dim(spark, source_dir), build_fct(spark, source_dir), sort=False)
    return approx_clv_quantiles(report)


def run_approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_amount_quantiles(Sources(spark, source_dir).orders())
