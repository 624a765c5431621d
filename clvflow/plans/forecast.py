"""Forecast of each customer's US dollar spend over a coming horizon.

Two empirical-Bayes pieces, each fitted with a handful of global aggregates:

* **Order rate.** A customer's orders per day follow a Poisson process whose
  rate varies across customers as a Gamma(shape r, rate a) distribution. The
  prior is fitted by the method of moments on each customer's observed rate
  (orders over days of exposure since signup); the posterior mean rate
  of a customer with x orders in T days is (r + x) / (a + T).
* **Order value.** A customer's mean order value is shrunk towards the
  population mean with Buhlmann credibility Z = n / (n + k), where k is the
  average within-customer variance of order values over the variance of the
  customers' true means.

The forecast is posterior rate x horizon x credibility-weighted order value.
Everything is per-customer aggregation over the fact (a partial aggregate per
task) and a broadcast of a one-row parameter table; nothing is collected.
:func:`holdout_accuracy` fits on orders before a cutoff day and scores the
forecast against the spend observed after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.functions.columns import MONEY
from clvflow.plans.marts import build_dim, build_fct

HORIZON_DAYS = 365


def customer_history(dim: DataFrame, fct: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """Per dimension customer: orders, exposure days and order-value moments before ``as_of``.

    Only dated fact rows of known customers with a positive US dollar amount
    count. Exposure runs from the signup day (or the first order, if earlier or
    if the signup day is unknown; the fact's first order day for undated
    customers without orders) to ``as_of``, by default the fact's last order
    day; at least one day. With ``as_of``, customers who signed up later are
    left out: they were not customers yet.
    """
    dated = fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("usd_amount") > 0))
    if as_of is not None:
        dated = dated.filter(F.to_date("order_date") < as_of)
    per_customer = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.to_date(F.min("order_date")).alias("first_day"),
        F.avg("usd_amount").alias("mean_value"),
        F.var_samp("usd_amount").alias("var_value"),
    )
    span = dated.agg(F.to_date(F.min("order_date")).alias("_start"), F.to_date(F.max("order_date")).alias("_end"))
    if as_of is not None:
        span = span.select("_start", as_of.alias("_end"))
    known = dim.filter(F.col("customer_id").isNotNull()).select("customer_id", F.to_date("signup_date").alias("signup_day"))
    if as_of is not None:
        known = known.filter(F.col("signup_day").isNull() | (F.col("signup_day") < as_of))
    start = F.coalesce(F.least("signup_day", "first_day"), F.col("_start"))
    return (
        known.join(per_customer, "customer_id", "left")
        .crossJoin(F.broadcast(span))
        .select(
            "customer_id",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.greatest(F.lit(1), F.datediff("_end", start) + 1).alias("exposure_days"),
            "mean_value",
            "var_value",
        )
    )


def fit_priors(history: DataFrame) -> DataFrame:
    """One row of prior parameters: rate shape and rate, population mean value, credibility k."""
    rate = F.col("orders") / F.col("exposure_days")
    buyer = F.col("orders") > 0
    moments = history.agg(
        (F.sum("orders") / F.sum("exposure_days")).alias("m"),
        F.var_pop(rate).alias("v_rate"),
        F.avg(1 / F.col("exposure_days")).alias("inv_t"),
        (F.sum(F.col("mean_value") * F.col("orders")) / F.sum("orders")).alias("mu"),
        F.avg("var_value").alias("within"),
        F.var_pop(F.when(buyer, F.col("mean_value"))).alias("between_raw"),
        F.avg(F.when(buyer, 1 / F.col("orders"))).alias("inv_n"),
    )
    # Observed rate variance = prior variance + Poisson noise m / T on average.
    prior_var = F.col("v_rate") - F.col("m") * F.col("inv_t")
    between = F.col("between_raw") - F.coalesce(F.col("within"), F.lit(0.0)) * F.col("inv_n")
    return moments.select(
        F.when(prior_var > 0, F.col("m") * F.col("m") / prior_var).alias("shape"),
        F.when(prior_var > 0, F.col("m") / prior_var).alias("rate"),
        "m",
        "mu",
        F.when(between > 0, F.coalesce(F.col("within"), F.lit(0.0)) / between).alias("k"),
    )


def forecast(history: DataFrame, priors: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expected orders, expected order value and expected spend over ``horizon_days``."""
    x, t = F.col("orders"), F.col("exposure_days")
    post_rate = F.when(F.col("shape").isNotNull(), (F.col("shape") + x) / (F.col("rate") + t)).otherwise(F.col("m"))
    z = F.when(F.col("k").isNull(), F.when(x > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(x / (x + F.col("k")))
    value = F.coalesce(z * F.coalesce(F.col("mean_value"), F.lit(0.0)) + (1 - z) * F.col("mu"), F.col("mu"))
    expected_orders = post_rate * F.lit(horizon_days)
    return history.crossJoin(F.broadcast(priors)).select(
        "customer_id",
        F.col("orders").alias("orders_observed"),
        F.col("exposure_days").cast("int").alias("exposure_days"),
        F.round(expected_orders, 4).alias("expected_orders"),
        F.round(value, 2).alias("expected_order_value_usd"),
        F.round((expected_orders * value).cast(MONEY), 2).cast("double").alias("forecast_usd"),
    )


def clv_forecast(dim: DataFrame, fct: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast spend of every known dimension customer over the next ``horizon_days``."""
    history = customer_history(dim, fct).checkpoint()
    return forecast(history, fit_priors(history), horizon_days)


def holdout_accuracy(dim: DataFrame, fct: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Fit on orders before ``cutoff``, forecast ``horizon_days`` ahead, and compare
    with the spend observed in [cutoff, cutoff + horizon). One row of metrics:
    customers, forecast and actual totals, mean absolute error of the model and
    of a naive forecast (past daily spend continued), and the correlation."""
    history = customer_history(dim, fct, F.lit(cutoff)).checkpoint()
    predicted = forecast(history, fit_priors(history), horizon_days)
    day = F.to_date("order_date")
    # the naive forecast continues each customer's past daily spend
    actual = (
        fct.filter(F.col("customer_id").isNotNull() & (F.col("usd_amount") > 0))
        .filter((day >= F.lit(cutoff)) & (day < F.date_add(F.lit(cutoff), horizon_days)))
        .groupBy("customer_id")
        .agg(F.sum("usd_amount").alias("actual_usd"))
    )
    past = (
        fct.filter(F.col("customer_id").isNotNull() & (F.col("usd_amount") > 0) & (day < F.lit(cutoff)))
        .groupBy("customer_id")
        .agg(F.sum("usd_amount").alias("past_usd"))
    )
    scored = (
        predicted.join(actual, "customer_id", "left")
        .join(past, "customer_id", "left")
        .select(
            "forecast_usd",
            F.coalesce(F.col("actual_usd"), F.lit(0.0)).alias("actual_usd"),
            (F.coalesce(F.col("past_usd"), F.lit(0.0)) / F.col("exposure_days") * horizon_days).alias("naive_usd"),
        )
    )
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("forecast_usd").alias("forecast_total"),
        F.sum("actual_usd").alias("actual_total"),
        F.avg(F.abs(F.col("forecast_usd") - F.col("actual_usd"))).alias("model_mae"),
        F.avg(F.abs(F.col("naive_usd") - F.col("actual_usd"))).alias("naive_mae"),
        F.corr("forecast_usd", "actual_usd").alias("correlation"),
    )


def run_clv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv_forecast(build_dim(spark, source_dir), build_fct(spark, source_dir))


HOLDOUT_DAYS = 180


def run_clv_forecast_accuracy(spark: SparkSession, source_dir: str, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Score the forecast on the last ``holdout_days`` of the fact: fit on the
    orders before that cutoff day, compare with the spend observed from it on.

    The cutoff follows the data (its last order day minus the holdout), so the
    score can be tracked between releases on a growing fact.
    """
    dim, fct = build_dim(spark, source_dir), build_fct(spark, source_dir)
    last = fct.agg(F.max(F.to_date("order_date"))).first()[0]
    if last is None:
        cutoff = None
        scores = holdout_accuracy(dim, fct.limit(0), dt.date(1970, 1, 1), holdout_days)
    else:
        cutoff = last - dt.timedelta(days=holdout_days - 1)
        scores = holdout_accuracy(dim, fct, cutoff, holdout_days)
    return scores.select(F.lit(cutoff).cast("date").alias("cutoff_day"), F.lit(holdout_days).alias("horizon_days"), "*")
