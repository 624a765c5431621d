"""The batch run: extract, clean, publish the star schema, audit what was written.

Both transforms are fully computed into staging before either published table
is replaced, so a corrupt date or a failed job leaves the earlier tables as they
were. The audits then read the published tables rather than recomputing the
transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvflow.operators.audit import audit_customers, audit_orders, audit_rows, stage_row_counts
from clvflow.operators.cleaning import rejected_orders
from clvflow.plans.marts import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL, VALID_ORDERS_SQL, dim_customers, fct_orders
from clvflow.sources.tables import Sources, output_dir, publish_tables, read_table

TABLES = ("dim_customers", "fct_orders")

# Reference SQL (DuckDB) over views raw_customers, raw_orders and exchange_rates.
AUDIT_CUSTOMERS_SQL = f"""
SELECT (SELECT count(*) FROM raw_customers) AS raw_rows, count(*) AS clean_rows,
       count(*) - count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), 'null')) AS duplicate_ids,
       count(*) FILTER (WHERE email IS NULL) AS missing_emails
FROM ({DIM_CUSTOMERS_SQL}) AS dim
"""

AUDIT_ORDERS_SQL = f"""
SELECT (SELECT count(*) FROM raw_orders) AS raw_rows, count(*) AS clean_rows,
       count(*) FILTER (WHERE total_amount <= 0) AS invalid_amounts,
       count(*) FILTER (WHERE usd_amount IS NULL OR isnan(usd_amount)) AS missing_usd_amounts
FROM ({FCT_ORDERS_SQL}) AS fct
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM raw_customers), o AS (SELECT count(*) AS n FROM raw_orders),
r AS (SELECT count(*) AS n FROM exchange_rates), d AS (SELECT count(*) AS n FROM ({DIM_CUSTOMERS_SQL}) AS dim),
k AS (SELECT count(*) AS n FROM ({VALID_ORDERS_SQL}) AS kept), f AS (SELECT count(*) AS n FROM ({FCT_ORDERS_SQL}) AS fct)
SELECT 'extract_customers' AS stage, c.n AS rows_in, c.n AS rows_out FROM c
UNION ALL SELECT 'extract_orders', o.n, o.n FROM o
UNION ALL SELECT 'extract_exchange_rates', r.n, r.n FROM r
UNION ALL SELECT 'deduplicate_customers', c.n, d.n FROM c, d
UNION ALL SELECT 'filter_invalid_orders', o.n, k.n FROM o, k
UNION ALL SELECT 'load_dim_customers', d.n, d.n FROM d
UNION ALL SELECT 'load_fct_orders', k.n, f.n FROM k, f
"""

ETL_JOB_SQL = f"""
WITH a AS ({AUDIT_CUSTOMERS_SQL}), b AS ({AUDIT_ORDERS_SQL})
SELECT 'dim_customers' AS table_name, 'raw_rows' AS metric, raw_rows AS value FROM a
UNION ALL SELECT 'dim_customers' AS table_name, 'clean_rows' AS metric, clean_rows AS value FROM a
UNION ALL SELECT 'dim_customers' AS table_name, 'duplicate_ids' AS metric, duplicate_ids AS value FROM a
UNION ALL SELECT 'dim_customers' AS table_name, 'missing_emails' AS metric, missing_emails AS value FROM a
UNION ALL SELECT 'fct_orders' AS table_name, 'raw_rows' AS metric, raw_rows AS value FROM b
UNION ALL SELECT 'fct_orders' AS table_name, 'clean_rows' AS metric, clean_rows AS value FROM b
UNION ALL SELECT 'fct_orders' AS table_name, 'invalid_amounts' AS metric, invalid_amounts AS value FROM b
UNION ALL SELECT 'fct_orders' AS table_name, 'missing_usd_amounts' AS metric, missing_usd_amounts AS value FROM b
"""


def default_targets(spark: SparkSession, area: str) -> dict[str, str]:
    return {name: output_dir(spark, area, name) for name in TABLES}


def etl_job(
    spark: SparkSession,
    sources: Sources,
    targets: dict[str, str],
    staging_root: str,
) -> DataFrame:
    """Build and publish ``dim_customers`` and ``fct_orders``; return the audits
    as (table_name, metric, value) rows computed on the published tables."""
    raw_customers = sources.customers()
    raw_orders = sources.orders()
    built = {
        "dim_customers": dim_customers(raw_customers),
        "fct_orders": fct_orders(raw_orders, sources.rates()),
    }
    publish_tables(spark, built, targets, staging_root)
    dim = read_table(spark, targets["dim_customers"])
    fct = read_table(spark, targets["fct_orders"])
    return audit_rows(audit_customers(raw_customers, dim), audit_orders(raw_orders, fct, nan_is_missing=False))


def publish_one(spark: SparkSession, name: str, df: DataFrame, target: str, staging_root: str) -> DataFrame:
    """Replace ``target`` with ``df`` (rows and schema) and read it back."""
    publish_tables(spark, {name: df}, {name: target}, staging_root)
    return read_table(spark, target)


# ---------------------------------------------------------------------------
# Runs over a source folder; outputs go under the shared checkpoint folder
# ---------------------------------------------------------------------------


def run_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_job(spark, Sources(spark, source_dir), default_targets(spark, "etl_job"), output_dir(spark, "staging"))


def run_write_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dim_customers(Sources(spark, source_dir).customers())
    target = output_dir(spark, "published", "dim_customers")
    return publish_one(spark, "dim_customers", dim, target, output_dir(spark, "staging"))


def run_write_fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    fct = fct_orders(src.orders(), src.rates())
    target = output_dir(spark, "published", "fct_orders")
    return publish_one(spark, "fct_orders", fct, target, output_dir(spark, "staging"))


def run_audit_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Sources(spark, source_dir).customers()
    return audit_customers(raw, dim_customers(raw))


def run_audit_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    raw = src.orders()
    return audit_orders(raw, fct_orders(raw, src.rates()))


def run_stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return stage_row_counts(src.customers(), src.orders(), src.rates())


def run_rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows the fact load drops to a quarantine table beside the
    published fact, replacing earlier contents, and read it back."""
    rejected = rejected_orders(Sources(spark, source_dir).orders(keep_extra=True))
    target = output_dir(spark, "published", "rejected_orders")
    return publish_one(spark, "rejected_orders", rejected, target, output_dir(spark, "staging"))
