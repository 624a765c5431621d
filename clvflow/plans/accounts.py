"""The star schema after account merges and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvflow.functions.columns import cents
from clvflow.operators.currency import broadcast_if_small
from clvflow.operators.merges import deleted_accounts, final_accounts, latest_merges
from clvflow.plans.marts import DIM_COLUMNS, DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL, build_dim, build_fct, customer_totals
from clvflow.sources.tables import Sources, output_dir, publish_tables, read_table

# Reference SQL (DuckDB) over the raw tables and a view customer_events.
CUSTOMER_EVENTS_SQL = f"""
WITH RECURSIVE dim AS MATERIALIZED ({DIM_CUSTOMERS_SQL}),
merges AS MATERIALIZED (
    SELECT customer_id AS id, merged_into AS target FROM customer_events
    WHERE upper(trim(event_type, ' ')) = 'MERGE' AND customer_id <> merged_into
      AND customer_id IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)
      AND merged_into IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_at DESC, merged_into DESC) = 1),
walk AS (
    SELECT id, target, 1 AS steps FROM merges
    UNION ALL
    SELECT w.id, m.target, steps + 1 FROM walk AS w JOIN merges AS m ON w.target = m.id
    WHERE steps <= (SELECT count(*) FROM merges)),
owners AS MATERIALIZED (SELECT id, target FROM walk WHERE target NOT IN (SELECT id FROM merges)),
deleted AS (SELECT customer_id FROM customer_events WHERE upper(trim(event_type, ' ')) = 'DELETE' AND customer_id IS NOT NULL),
members AS (
    SELECT customer_id AS id, customer_id AS target FROM dim WHERE customer_id NOT IN (SELECT id FROM owners)
    UNION ALL SELECT id, target FROM owners),
totals AS (
    SELECT m.target, count(f.order_id) AS orders, sum(CAST(f.usd_amount AS DECIMAL(28,8))) AS usd
    FROM members AS m JOIN ({FCT_ORDERS_SQL}) AS f ON f.customer_id = m.id GROUP BY m.target)
SELECT d.*, (SELECT count(*) FROM owners AS o WHERE o.target = d.customer_id) AS merged_accounts,
       coalesce(t.orders, 0) AS total_orders_placed, CAST(round(coalesce(t.usd, 0), 2) AS DOUBLE) AS lifetime_value_usd
FROM dim AS d LEFT JOIN totals AS t ON t.target = d.customer_id
WHERE d.customer_id IS NOT NULL AND d.customer_id NOT IN (SELECT id FROM owners)
  AND d.customer_id NOT IN (SELECT customer_id FROM deleted)
"""


def apply_customer_events(dim: DataFrame, fct: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The dimension and the fact after the events, and (customer_id, remaining_id) of merged accounts.

    The dimension loses merged and deleted accounts. The fact keeps all rows; those of
    merged accounts go to the one that took over. A deletion removes the account that it
    names, together with all it took over; naming a merged account changes nothing.
    """
    owners = final_accounts(latest_merges(events, dim.filter("customer_id is not null")))
    gone = owners.select("customer_id").unionByName(deleted_accounts(events))
    left = dim.join(gone, "customer_id", "left_anti").select(*dim.columns)
    moved = fct.join(broadcast_if_small(owners), "customer_id", "left")
    moved = moved.withColumn("customer_id", F.coalesce("remaining_id", "customer_id")).select(*fct.columns)
    return left, moved, owners


def account_report(dim: DataFrame, fct: DataFrame, owners: DataFrame) -> DataFrame:
    """Per remaining account: its dimension row, how many it took over, and orders and value of them all."""
    taken = owners.groupBy(F.col("remaining_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged_accounts"))
    joined = dim.filter("customer_id is not null").join(taken, "customer_id", "left").join(customer_totals(fct), "customer_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("merged_accounts", "total_orders_placed")]
    return joined.select(*DIM_COLUMNS, *counts, cents("_usd_exact", "_usd_beyond").alias("lifetime_value_usd"))


def run_apply_customer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both tables after all recorded events and report from them."""
    events = Sources(spark, source_dir).customer_events()
    dim, fct, owners = apply_customer_events(build_dim(spark, source_dir), build_fct(spark, source_dir), events)
    targets = {name: output_dir(spark, "merged_accounts", name) for name in ("dim_customers", "fct_orders")}
    publish_tables(spark, {"dim_customers": dim, "fct_orders": fct}, targets, output_dir(spark, "staging"))
    return account_report(*(read_table(spark, targets[name]) for name in targets), owners)
