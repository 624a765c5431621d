"""Order amounts at the rate known at some moment, or at the last rate quoted before a gap.

Both are joins to periods: a quote holds from its own time until the next one. Periods
of one currency never overlap, so an order meets at most one and is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.functions.columns import is_unicode_blank
from clvflow.operators.currency import broadcast_if_small


def _usable(quotes: DataFrame) -> DataFrame:
    """Quotes that can convert an amount."""
    rate = F.col("rate_to_usd")
    return quotes.filter(rate.isNotNull() & ~F.isnan(rate) & ~is_unicode_blank("currency"))


def quote_periods(quotes: DataFrame) -> DataFrame:
    """Per currency and quoted day, which rate was the latest known in each period.

    Columns: currency, date, since and until (NULL: open), known_rate (NULL before the
    first quote), and latest_rate and latest_source, which no later quote replaces. Of
    quotes published at the same moment the greater rate counts, then the greater source.
    """
    best = F.max(F.struct("rate_to_usd", "source")).alias("quote")
    moments = _usable(quotes).filter("quoted_at is not null").groupBy("currency", "date", "quoted_at").agg(best)
    timeline = Window.partitionBy("currency", "date").orderBy("quoted_at")
    whole = timeline.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = moments.select(
        "currency",
        "date",
        F.lag("quoted_at").over(timeline).isNull().alias("_first"),
        F.struct(F.col("quoted_at").alias("since"), F.lead("quoted_at").over(timeline).alias("until"), F.col("quote.rate_to_usd").alias("known_rate")).alias("_own"),
        F.last("quote").over(whole).alias("_latest"),
    )
    moment, rate = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("double")
    before = F.struct(moment.alias("since"), F.col("_own.since").alias("until"), rate.alias("known_rate"))
    both = F.when(F.col("_first"), F.array(before, "_own")).otherwise(F.array("_own"))
    latest = F.col("_latest.rate_to_usd").alias("latest_rate"), F.col("_latest.source").alias("latest_source")
    return periods.select("currency", "date", *latest, F.inline(both))


def restated_orders(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """``orders`` with booked_usd_amount, restated_usd_amount and rate_source.

    An order is booked at the latest quote for its currency and day that was out when it
    arrived (``ingested_at``), and restated at the latest of all, whose source is named.
    Without such a quote the amount stays as it is. Dates are parsed already; a missing
    date matches quotes without one. One row per order row, however many quotes there are.
    """
    p = quote_periods(quotes).withColumnsRenamed({"currency": "_currency", "date": "_date"})
    at, since, until = F.col("ingested_at"), F.col("since"), F.col("until")
    inside = F.when(at.isNull(), since.isNull()).otherwise((since.isNull() | (since <= at)) & (until.isNull() | (at < until)))
    same = (F.col("currency") == F.col("_currency")) & F.col("order_date").eqNullSafe(F.col("_date"))
    amount = F.col("total_amount")
    return orders.join(broadcast_if_small(p), same & inside, "left").select(
        *orders.columns,
        (amount * F.coalesce("known_rate", F.lit(1.0))).alias("booked_usd_amount"),
        (amount * F.coalesce("latest_rate", F.lit(1.0))).alias("restated_usd_amount"),
        F.col("latest_source").alias("rate_source"),
    )


def fill_forward(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """``fact`` with rate_day and filled_usd_amount: rows kept at face value take their currency's last rate.

    ``fact`` tells in ``converted`` which rows have a rate of their own. The last rate is that
    of the latest quoted day up to the order's day, weekends included; of several on a day
    the greatest. Undated rows, blank currencies and days before the first quote keep their amount.
    """
    day = F.to_date("date").alias("rate_day")
    daily = _usable(rates).filter("date is not null").groupBy(F.col("currency").alias("_currency"), day).agg(F.max("rate_to_usd").alias("_rate"))
    following = F.lead("rate_day").over(Window.partitionBy("_currency").orderBy("rate_day"))
    # A quote gets a row for each week (its Monday) until the next one, so that an order is
    # compared with the quotes of its own week only. A currency's last quote has no end and
    # gets one row without a week.
    weeks = F.sequence(F.trunc("rate_day", "week"), F.date_sub("_next_day", 1), F.expr("interval 7 days"))
    quotes = broadcast_if_small(daily.withColumn("_next_day", following).withColumn("_week", F.explode_outer(weeks)))
    earlier = quotes.filter("_week is not null")
    last = quotes.filter("_week is null").select(F.col("_currency").alias("_last_currency"), F.col("rate_day").alias("_last_day"), F.col("_rate").alias("_last_rate"))
    lacking = F.when(~F.col("converted"), F.col("currency"))
    ordered = F.to_date("order_date")
    inside = (F.trunc(ordered, "week") == F.col("_week")) & (F.col("rate_day") <= ordered) & (ordered < F.col("_next_day"))
    joined = fact.join(earlier, (lacking == F.col("_currency")) & inside, "left").join(
        last, (lacking == F.col("_last_currency")) & (F.col("_last_day") <= ordered), "left"
    )
    filled = F.coalesce(F.col("total_amount") * F.coalesce("_rate", "_last_rate"), "usd_amount").alias("filled_usd_amount")
    return joined.select(*fact.columns, F.coalesce("rate_day", "_last_day").alias("rate_day"), filled)
