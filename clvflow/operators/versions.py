"""Latest-version views of re-delivered records: current orders, the version
history of each customer, and the customer rows that deduplication discards.

Choosing the latest version per key is a max-of-struct aggregation, so each map
task reduces its rows to one per key before the shuffle; a key holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.operators.cleaning import parse_dates, version_rank
from clvflow.operators.skew import lookup_join, replicate_rows

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "currency", "status", "ingested_at"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "signup_date"]
TIEBREAK = ("full_name", "email", "phone")


# Reference SQL (DuckDB) of the version history over the raw_customers view.
CUSTOMER_VERSIONS_SQL = """
WITH v AS (
    SELECT DISTINCT customer_id, full_name, email, phone, signup_date AS raw_signup,
           CASE WHEN signup_date IS NULL OR signup_date = '' THEN NULL ELSE CAST(signup_date AS TIMESTAMP) END AS signup_date
    FROM raw_customers WHERE customer_id IS NOT NULL)
SELECT customer_id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       full_name, email, phone, signup_date,
       row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM v
WINDOW w AS (PARTITION BY customer_id
             ORDER BY signup_date IS NULL, signup_date, full_name NULLS FIRST, email NULLS FIRST,
                      phone NULLS FIRST, raw_signup NULLS FIRST)
"""


def order_version_rank() -> Column:
    """Ordering of order versions: later arrival first, then the greatest
    (status, order_date, currency, customer_id, total_amount) with NULL lowest
    and NaN above every number (Spark's struct ordering)."""
    return F.struct(*[F.col(c) for c in ("ingested_at", "status", "order_date", "currency", "customer_id", "total_amount")])


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order id: the highest-ranked version, raw values unchanged."""
    best = F.max(F.struct(order_version_rank().alias("rank"))).alias("best")
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(best)
        .select(
            "order_id",
            F.col("best.rank.customer_id").alias("customer_id"),
            F.col("best.rank.order_date").alias("order_date"),
            F.col("best.rank.total_amount").alias("total_amount"),
            F.col("best.rank.currency").alias("currency"),
            F.col("best.rank.status").alias("status"),
            F.col("best.rank.ingested_at").alias("ingested_at"),
        )
    )


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every distinct raw version of each non-NULL customer id, ranked.

    Versions ascend by parsed signup date, then (full_name, email, phone) with
    NULL lowest; undated versions come after every dated one. The last one is
    the version the dimension keeps. Exact repeats collapse first (a partial
    aggregate), so the window sees one row per distinct version only.
    """
    versions = (
        customers.select(*CUSTOMER_COLUMNS)
        .filter(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("_raw_signup", F.col("signup_date"))
        .transform(lambda d: parse_dates(d, "signup_date"))
    )
    order = [
        F.col("signup_date").isNull().asc(),
        F.col("signup_date").asc(),
        *[F.col(c).asc_nulls_first() for c in TIEBREAK],
        F.col("_raw_signup").asc_nulls_first(),
    ]
    w = Window.partitionBy("customer_id").orderBy(*order)
    last = Window.partitionBy("customer_id")
    return versions.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        *TIEBREAK,
        "signup_date",
        (F.row_number().over(w) == F.count(F.lit(1)).over(last)).alias("is_current"),
    )


def superseded_customers(customers: DataFrame) -> DataFrame:
    """Raw customer rows that deduplication drops: every row of an id (NULL as one
    id) except one copy of the version the dimension keeps, as a multiset.

    Rows that differ from their id's kept version pass through untouched; copies
    of the kept version are counted and re-emitted one fewer time, with the
    repetition itself spread over tasks when a version repeats very often.
    """
    raw = customers.select(*CUSTOMER_COLUMNS)
    parsed = raw.withColumn("_parsed", F.col("signup_date")).transform(lambda d: parse_dates(d, "_parsed"))
    best = F.max(F.struct(version_rank("_parsed", TIEBREAK).alias("rank"), F.col("signup_date").alias("raw_signup")))
    kept = parsed.groupBy("customer_id").agg(best.alias("_kept")).select(
        "customer_id",
        *[F.col(f"_kept.rank.{c}").alias(f"_k_{c}") for c in TIEBREAK],
        F.col("_kept.raw_signup").alias("_k_signup_date"),
    )
    tagged = lookup_join(raw, kept, "customer_id", "left", null_safe=True)
    is_kept = F.lit(True)
    for c in (*TIEBREAK, "signup_date"):
        is_kept = is_kept & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    tagged = tagged.withColumn("_is_kept", is_kept).select(*CUSTOMER_COLUMNS, "_is_kept")
    others = tagged.filter(~F.col("_is_kept")).select(*CUSTOMER_COLUMNS)
    extra_copies = (
        tagged.filter(F.col("_is_kept"))
        .groupBy(*CUSTOMER_COLUMNS)
        .agg((F.count(F.lit(1)) - 1).alias("_copies"))
        .filter(F.col("_copies") > 0)
    )
    return others.unionByName(replicate_rows(extra_copies, "_copies").select(*CUSTOMER_COLUMNS))
