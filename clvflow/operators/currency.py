"""Conversion of order amounts to US dollars at each day's quoted rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.functions.columns import is_unicode_blank

# Largest rate table that is broadcast to every task. The daily quote table has
# one row per currency and business day (about 8,000 rows for a decade of
# quotes), so it sits far below this; a larger table takes a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the small side; beyond the
    bound the plan keeps a shuffle join, which adaptive execution can still
    rebalance at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def match_rates(orders: DataFrame, rates: DataFrame, broadcast_rates: bool = True) -> DataFrame:
    """Left join of parsed orders to parsed rates, keeping ``rate_to_usd``.

    Currency must be identical text (NULL matches nothing); the parsed dates
    must be equal, NULL matching NULL. Every matching rate gives one row, so
    repeated quotes repeat the order.
    """
    r = rates.select(
        F.col("currency").alias("_rate_currency"),
        F.col("rate_to_usd"),
        F.col("date").alias("_rate_date"),
    )
    if broadcast_rates:
        r = broadcast_if_small(r)
    cond = (F.col("currency") == F.col("_rate_currency")) & F.col("order_date").eqNullSafe(F.col("_rate_date"))
    return orders.join(r, cond, "left").drop("_rate_currency", "_rate_date")


def uses_rate() -> F.Column:
    """True when the matched rate applies: a real currency and a usable rate."""
    rate = F.col("rate_to_usd")
    return ~is_unicode_blank("currency") & rate.isNotNull() & ~F.isnan(rate)


def orders_in_usd(orders: DataFrame, rates: DataFrame, keep_rate: bool = False, broadcast_rates: bool = True) -> DataFrame:
    """Append ``usd_amount`` = amount x rate, unrounded, or the amount itself when
    the currency is missing or blank (even if a rate matched), the rate is NULL or
    NaN, or no rate matched. Zero and negative rates apply; USD is not special.

    ``orders`` has ``order_date`` and ``rates`` has ``date`` already parsed.
    """
    joined = match_rates(orders, rates, broadcast_rates)
    amount = F.col("total_amount")
    usd = F.when(uses_rate(), amount * F.col("rate_to_usd")).otherwise(amount)
    out = joined.withColumn("usd_amount", usd)
    if keep_rate:
        return out.withColumn("converted", uses_rate())
    return out.drop("rate_to_usd")
