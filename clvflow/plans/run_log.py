"""The batch run with a log of the rows that each run read, kept and wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.operators.audit import extract_counts, stage_entries
from clvflow.plans.job import TABLES, etl_job
from clvflow.plans.marts import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL
from clvflow.sources.tables import ArrivedSources, Sources, add_once, new_run_id, output_dir, read_table

CUTOFF = dt.datetime(2024, 1, 1)

LOG_SCHEMA = "run_no INT, stage STRING, rows_in BIGINT, rows_out BIGINT"


def _run_sql(run_no: int, before: str) -> str:
    """Reference SQL (DuckDB) of one run's entries over the rows that arrived before a moment."""
    tables = {name: f"(SELECT * FROM {name} WHERE ingested_at < TIMESTAMP '{before}') AS {name}" for name in ("raw_customers", "raw_orders")}
    dim, fct = DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL
    for name, rows in tables.items():
        dim, fct = dim.replace(f"FROM {name}", f"FROM {rows}"), fct.replace(f"FROM {name}", f"FROM {rows}")
    return f"""
SELECT {run_no} AS run_no, unnest(['extract_customers', 'extract_orders', 'extract_exchange_rates', 'deduplicate_customers',
                                   'filter_invalid_orders', 'load_dim_customers', 'load_fct_orders']) AS stage,
       unnest([c, o, r, c, o, d, k]) AS rows_in, unnest([c, o, r, d, k, d, f]) AS rows_out
FROM (SELECT (SELECT count(*) FROM {tables['raw_customers']}) AS c, (SELECT count(*) FROM {tables['raw_orders']}) AS o,
             (SELECT count(*) FROM exchange_rates) AS r, (SELECT count(*) FROM ({dim}) AS dim) AS d, (SELECT count(*) FROM ({fct}) AS fct) AS f,
             (SELECT count(*) FROM {tables['raw_orders']} WHERE total_amount > 0 AND NOT isnan(total_amount)) AS k)
"""


RUN_LOG_SQL = f"{_run_sql(1, f'{CUTOFF}')} UNION ALL {_run_sql(2, '9999-01-01')}"


def logged_etl_job(spark: SparkSession, sources: Sources, targets: dict[str, str], staging_root: str, log: str, run_no: int) -> DataFrame:
    """Run the batch job and add its counts to ``log`` under ``run_no``; return the whole log.

    Both loads are counted in the published tables. Entries of other runs are never
    touched, and a run that is in the log already adds nothing when it is repeated.
    """
    etl_job(spark, sources, targets, staging_root)
    written = [read_table(spark, targets[name]).agg(F.count(F.lit(1)).alias(count)) for name, count in zip(TABLES, ("dim", "fct"))]
    counts = extract_counts(sources.customers(), sources.orders(), sources.rates()).crossJoin(written[0]).crossJoin(written[1])
    add_once(stage_entries(counts).coalesce(1), f"{log}/run_no={run_no}")
    return spark.read.schema(LOG_SCHEMA).parquet(log).select("run_no", "stage", "rows_in", "rows_out")


def run_etl_run_log(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Two runs on the same targets: one on what had arrived before the cutoff, one on everything."""
    folder = output_dir(spark, "run_log", new_run_id())
    targets = {name: f"{folder}/{name}" for name in TABLES}
    for run_no, before in enumerate((cutoff, None), 1):
        sources = ArrivedSources(spark, source_dir, before=before)
        entries = logged_etl_job(spark, sources, targets, f"{folder}/staging", f"{folder}/log", run_no)
    return entries
