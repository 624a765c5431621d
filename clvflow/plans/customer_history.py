"""The customer dimension as it was at any moment, and orders beside the customer known when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.functions.columns import year_month
from clvflow.operators.cleaning import default_emails, normalize_phones, parse_order_dates, parse_rate_dates, parse_signup_dates, version_rank
from clvflow.operators.currency import orders_in_usd
from clvflow.operators.skew import hot_keys, lookup_join
from clvflow.plans.job import publish_one
from clvflow.plans.marts import DIM_COLUMNS, FACT_COLUMNS, PARSE_RATE_DATES_SQL, SQL_BLANK
from clvflow.sources.tables import Sources, new_run_id, output_dir

# Reference SQL (DuckDB): the dimension is chosen anew at every moment at which a customer's row arrived.
CUSTOMER_HISTORY_SQL = f"""
WITH c AS (SELECT customer_id, full_name, email, phone, ingested_at,
                  CASE WHEN signup_date IS NULL OR signup_date = '' THEN NULL ELSE CAST(signup_date AS TIMESTAMP) END AS signup_date
           FROM raw_customers WHERE customer_id IS NOT NULL),
moments AS (SELECT DISTINCT customer_id, ingested_at AS valid_from FROM c),
chosen AS (SELECT m.valid_from, c.* FROM moments AS m JOIN c ON c.customer_id = m.customer_id AND c.ingested_at <= m.valid_from
           QUALIFY row_number() OVER (PARTITION BY m.customer_id, m.valid_from
                                      ORDER BY c.signup_date IS NULL DESC, c.signup_date DESC, c.full_name DESC NULLS LAST,
                                               c.email DESC NULLS LAST, c.phone DESC NULLS LAST) = 1),
shown AS (SELECT customer_id, full_name,
                 CASE WHEN email IS NULL OR regexp_full_match(email, '{SQL_BLANK}') THEN 'unknown@domain.com' ELSE email END AS email,
                 regexp_replace(phone, '\\P{{Nd}}', '', 'g') AS phone, signup_date, valid_from FROM chosen),
changes AS (SELECT *, row(full_name, email, phone, signup_date) AS state FROM shown
            WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
            QUALIFY lag(valid_from) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w)
SELECT * EXCLUDE (state), lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM changes
"""

ORDERS_WITH_HISTORY_SQL = f"""
SELECT o.order_id, o.customer_id, o.at AS order_date, o.total_amount, o.currency, o.status,
       CASE WHEN regexp_full_match(o.currency, '{SQL_BLANK}') OR r.rate_to_usd IS NULL OR isnan(r.rate_to_usd)
            THEN o.total_amount ELSE o.total_amount * r.rate_to_usd END AS usd_amount,
       h.full_name, h.email, strftime(h.signup_date, '%Y-%m') AS customer_cohort, h.valid_from
FROM (SELECT *, CASE WHEN order_date = '' THEN NULL ELSE CAST(order_date AS TIMESTAMP) END AS at
      FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) AS o
LEFT JOIN ({PARSE_RATE_DATES_SQL}) AS r ON o.currency = r.currency AND o.at IS NOT DISTINCT FROM r.date
LEFT JOIN ({CUSTOMER_HISTORY_SQL}) AS h
  ON h.customer_id = o.customer_id AND h.valid_from <= o.ingested_at AND (h.valid_to IS NULL OR o.ingested_at < h.valid_to)
"""


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id and unbroken period in which the dimension showed the same values.

    Columns: those of the dimension, valid_from, and valid_to, the next period's start or NULL.
    A version shows from its arrival when it outranks all earlier ones. To find these, each
    month's versions are compared among themselves and with the best of earlier months, so a
    customer with very many versions is spread over months.
    """
    rows = parse_signup_dates(raw_customers.filter("customer_id is not null").select(*DIM_COLUMNS, "ingested_at"))
    month = F.trunc("ingested_at", "MM").alias("_month")
    arrived = rows.groupBy("customer_id", month, "ingested_at").agg(F.max(version_rank()).alias("version"))
    monthly = arrived.groupBy("customer_id", "_month").agg(F.max("version").alias("_top"))
    so_far = (Window.unboundedPreceding, -1)
    earlier = F.max("_top").over(Window.partitionBy("customer_id").orderBy("_month").rowsBetween(*so_far))
    inside = F.max("version").over(Window.partitionBy("customer_id", "_month").orderBy("ingested_at").rowsBetween(*so_far))
    ranked = arrived.withColumn("_inside", inside).join(monthly.select("customer_id", "_month", earlier.alias("_earlier")), ["customer_id", "_month"])
    best = F.greatest("_inside", "_earlier")
    shown = ranked.filter(best.isNull() | (F.col("version") > best)).select(
        "customer_id", "version.full_name", "version.email", "version.phone", F.col("version.signup").alias("signup_date"), F.col("ingested_at").alias("valid_from")
    )
    shown = shown.transform(normalize_phones).transform(default_emails)
    timeline = Window.partitionBy("customer_id").orderBy("valid_from")
    values = F.struct(*DIM_COLUMNS)
    changes = shown.withColumn("_same", values.eqNullSafe(F.lag(values).over(timeline))).filter("not _same").drop("_same")
    return changes.withColumn("valid_to", F.lead("valid_from").over(timeline))


def orders_with_history(orders: DataFrame, rates: DataFrame, history: DataFrame) -> DataFrame:
    """The order fact with full_name, email and cohort of the customer as known when each order arrived.

    A period lookup: an order meets at most one period of its customer, so no row is
    multiplied. ``orders`` has ``ingested_at``. valid_from tells since when the dimension had
    shown that customer so; all four columns are NULL for a customer not known yet.
    """
    fact = orders_in_usd(parse_order_dates(orders.select(*FACT_COLUMNS[:-1], "ingested_at")), parse_rate_dates(rates))
    periods = history.select("customer_id", "full_name", "email", year_month("signup_date").alias("customer_cohort"), "valid_from", "valid_to")
    known = (F.col("valid_from") <= F.col("ingested_at")) & (F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to")))
    hot = hot_keys(orders.select("customer_id"), "customer_id")
    joined = lookup_join(fact, periods, "customer_id", hot=hot, also=known)
    return joined.select(*FACT_COLUMNS, "full_name", "email", "customer_cohort", "valid_from")


def run_orders_with_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of the dimension and look up each order's customer in it."""
    src = Sources(spark, source_dir)
    target = output_dir(spark, "history", new_run_id(), "customer_history")
    history = publish_one(spark, "customer_history", customer_history(src.customers(keep_extra=True)), target, output_dir(spark, "staging"))
    return orders_with_history(src.orders(keep_extra=True), src.rates(), history)
