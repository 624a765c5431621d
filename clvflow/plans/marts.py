"""The star schema and the lifetime value report.

``dim_customers`` and ``fct_orders`` are composed from the cleaning and
currency operators; ``clv_report`` aggregates the fact per customer before it
joins the dimension, so a customer with millions of orders costs one row in
the join instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.functions.columns import cents, money_beyond_sum, money_exact_sum, year_month
from clvflow.operators.cleaning import (
    default_emails,
    latest_customers,
    normalize_phones,
    parse_order_dates,
    parse_rate_dates,
    parse_signup_dates,
    valid_orders,
)
from clvflow.operators.currency import orders_in_usd
from clvflow.operators.linking import linked_customer_groups
from clvflow.operators.versions import current_orders, customer_versions, superseded_customers
from clvflow.sources.tables import Sources
from clvflow.sources.text_files import TextSources

DIM_COLUMNS = ["customer_id", "full_name", "email", "phone", "signup_date"]

# Reference SQL (DuckDB) over views raw_customers, raw_orders and exchange_rates,
# stating what the queries of this module return. Blank means NULL, empty or
# only Unicode whitespace; a digit is any Unicode decimal digit.
SQL_BLANK = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]*"

PARSE_SIGNUP_DATES_SQL = """
SELECT customer_id, full_name, email, phone,
       CASE WHEN signup_date IS NULL OR signup_date = '' THEN NULL
            ELSE CAST(signup_date AS TIMESTAMP) END AS signup_date
FROM raw_customers
"""

LATEST_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, email, phone, signup_date
FROM ({PARSE_SIGNUP_DATES_SQL}) AS parsed
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date IS NULL DESC, signup_date DESC,
             full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) = 1
"""

NORMALIZE_PHONES_SQL = """
SELECT customer_id, full_name, email, regexp_replace(phone, '\\P{Nd}', '', 'g') AS phone, signup_date
FROM raw_customers
"""

DEFAULT_EMAILS_SQL = f"""
SELECT customer_id, full_name,
       CASE WHEN email IS NULL OR regexp_full_match(email, '{SQL_BLANK}') THEN 'unknown@domain.com'
            ELSE email END AS email,
       phone, signup_date
FROM raw_customers
"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name,
       CASE WHEN email IS NULL OR regexp_full_match(email, '{SQL_BLANK}') THEN 'unknown@domain.com'
            ELSE email END AS email,
       regexp_replace(phone, '\\P{{Nd}}', '', 'g') AS phone,
       signup_date
FROM ({LATEST_CUSTOMERS_SQL}) AS latest
"""

VALID_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, total_amount, currency, status
FROM raw_orders
WHERE total_amount > 0 AND NOT isnan(total_amount)
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT order_id, customer_id,
       CASE WHEN order_date IS NULL OR order_date = '' THEN NULL
            ELSE CAST(order_date AS TIMESTAMP) END AS order_date,
       total_amount, currency, status
FROM ({VALID_ORDERS_SQL}) AS valid
"""

PARSE_RATE_DATES_SQL = """
SELECT currency, rate_to_usd,
       CASE WHEN date IS NULL OR date = '' THEN NULL ELSE CAST(date AS TIMESTAMP) END AS date
FROM exchange_rates
"""

FCT_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status,
       CASE WHEN o.currency IS NULL OR regexp_full_match(o.currency, '{SQL_BLANK}')
                 OR r.rate_to_usd IS NULL OR isnan(r.rate_to_usd)
            THEN o.total_amount ELSE o.total_amount * r.rate_to_usd END AS usd_amount
FROM ({PARSE_ORDER_DATES_SQL}) AS o
LEFT JOIN ({PARSE_RATE_DATES_SQL}) AS r
  ON o.currency = r.currency AND o.order_date IS NOT DISTINCT FROM r.date
"""

CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, total_amount, currency, status, ingested_at
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
             currency DESC NULLS LAST, customer_id DESC NULLS LAST, total_amount DESC NULLS LAST) = 1
"""

SUPERSEDED_CUSTOMERS_SQL = f"""
WITH parsed AS (
    SELECT customer_id, full_name, email, phone, signup_date AS raw_signup,
           CASE WHEN signup_date IS NULL OR signup_date = '' THEN NULL
                ELSE CAST(signup_date AS TIMESTAMP) END AS signup_ts
    FROM raw_customers)
SELECT customer_id, full_name, email, phone, raw_signup AS signup_date FROM parsed
EXCEPT ALL
SELECT customer_id, full_name, email, phone, raw_signup FROM parsed
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_ts IS NULL DESC, signup_ts DESC,
             full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
             raw_signup DESC NULLS LAST) = 1
"""
FACT_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "currency", "status", "usd_amount"]


def dim_customers(raw_customers: DataFrame, date_layout: str | None = None) -> DataFrame:
    """Latest version per customer id, digits-only phone, default for blank emails.

    Dates are ISO text unless ``date_layout`` states another layout, such as dd/MM/yyyy.
    """
    return (
        raw_customers.select(*DIM_COLUMNS)
        .transform(latest_customers, layout=date_layout)
        .transform(normalize_phones)
        .transform(default_emails)
    )


def fct_orders(raw_orders: DataFrame, rates: DataFrame, date_layout: str | None = None) -> DataFrame:
    """Positive orders, dates parsed after the filter, converted to US dollars.

    Both sources' dates are ISO text unless ``date_layout`` states another layout.
    """
    orders = parse_order_dates(raw_orders.select(*FACT_COLUMNS[:-1]), layout=date_layout)
    return orders_in_usd(orders, parse_rate_dates(rates, layout=date_layout)).select(*FACT_COLUMNS)


def customer_totals(fct: DataFrame) -> DataFrame:
    """Per known customer id: order ids counted and the two parts of the USD total."""
    return (
        fct.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders_placed"),
            money_exact_sum("usd_amount").alias("_usd_exact"),
            money_beyond_sum("usd_amount").alias("_usd_beyond"),
        )
    )


def clv_report(dim: DataFrame, fct: DataFrame, sort: bool = True) -> DataFrame:
    """Per dimension row: order count, lifetime value to the cent, signup cohort.

    Requires one dimension row per customer id, which :func:`dim_customers`
    guarantees; then aggregating before the join gives the same answer as
    joining first. Customers without orders report 0.
    """
    totals = customer_totals(fct)
    out = dim.select("customer_id", "full_name", "signup_date").join(totals, "customer_id", "left").select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("total_orders_placed"), F.lit(0)).cast("bigint").alias("total_orders_placed"),
        cents("_usd_exact", "_usd_beyond").alias("lifetime_value_usd"),
        year_month("signup_date").alias("customer_cohort"),
    )
    if sort:
        out = out.orderBy(F.desc("lifetime_value_usd"), F.asc_nulls_last("customer_id"))
    return out


# ---------------------------------------------------------------------------
# Runs over a source folder
# ---------------------------------------------------------------------------


def build_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customers(Sources(spark, source_dir).customers())


def build_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fct_orders(src.orders(), src.rates())


def build_clv_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv_report(build_dim(spark, source_dir), build_fct(spark, source_dir))


def build_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_customers(Sources(spark, source_dir).customers())


def build_valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_orders(Sources(spark, source_dir).orders())


def build_orders_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    orders = parse_order_dates(src.orders())
    return orders_in_usd(orders, parse_rate_dates(src.rates())).select(*FACT_COLUMNS)


def build_parse_signup_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_signup_dates(Sources(spark, source_dir).customers())


def build_parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_order_dates(Sources(spark, source_dir).orders())


def build_parse_rate_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_rate_dates(Sources(spark, source_dir).rates())


def build_normalize_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_phones(Sources(spark, source_dir).customers())


def build_default_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_emails(Sources(spark, source_dir).customers())


def build_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_orders(Sources(spark, source_dir).orders(keep_extra=True))


def build_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_versions(Sources(spark, source_dir).customers())


def build_superseded_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return superseded_customers(Sources(spark, source_dir).customers())


def build_linked_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_customer_groups(build_dim(spark, source_dir))


def clv_report_from_text(spark: SparkSession, folder: str, delimiter: str, date_layout: str) -> DataFrame:
    """The lifetime value report from delimited text exports whose dates have the stated layout.

    A missing column fails before any row is read. So does, while reading, a date in another
    layout, ISO included; orders without a positive amount are dropped before their date is read.
    """
    src = TextSources(spark, folder, delimiter=delimiter)
    return clv_report(dim_customers(src.customers(), date_layout), fct_orders(src.orders(), src.rates(), date_layout))
