"""Cleaning operators: amount filter, strict date parsing, phone and email
clean-up, and latest-version deduplication of customers.

Each operator is a ``DataFrame -> DataFrame`` function that touches only the
columns it names, so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from clvflow.functions.columns import (
    DEFAULT_EMAIL,
    col_of,
    digits_only,
    is_unicode_blank,
    strict_timestamp,
    try_parse_timestamp,
)


# Reference SQL (DuckDB) of the quarantine over the raw_orders view.
REJECTED_ORDERS_SQL = """
SELECT *, CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'missing_amount'
               ELSE 'non_positive_amount' END AS reject_reason
FROM raw_orders
WHERE total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0
"""


def is_valid_amount(amount: str) -> Column:
    """Strictly positive; Spark orders NaN above every number, so ``> 0`` alone would let it pass."""
    a = F.col(amount)
    return (a > 0) & ~F.isnan(a)


def valid_orders(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """Keep rows whose amount is strictly positive. NULL and NaN are dropped."""
    return orders.filter(is_valid_amount(amount))


def rejected_orders(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """The rows :func:`valid_orders` drops, unchanged, with ``reject_reason``:
    'missing_amount' for NULL or NaN, 'non_positive_amount' for zero or below.
    Together with the kept rows they make up the input exactly."""
    a = F.col(amount)
    reason = F.when(a.isNull() | F.isnan(a), "missing_amount").when(a <= 0, "non_positive_amount")
    return orders.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def parse_dates(df: DataFrame, column: str, layout: str | None = None) -> DataFrame:
    """Replace a date text column by a timestamp without zone; bad text fails.

    Text is ISO, or has the given ``layout``, such as dd/MM/yyyy; a time of day may follow.

    The lenient parse is a projection of its own, so the pattern match and the
    cast run once per row (Catalyst keeps a non-trivial expression that is used
    twice in its own projection rather than inlining it).
    """
    source_type = df.schema[column].dataType
    if isinstance(source_type, (DateType, TimestampType, TimestampNTZType)):
        return df.withColumn(column, F.col(column).cast(TimestampNTZType()))
    parsed = f"_{column}_parsed"
    return (
        df.withColumn(parsed, try_parse_timestamp(column, layout))
        .withColumn(column, strict_timestamp(column, parsed, column))
        .drop(parsed)
    )


def parse_signup_dates(customers: DataFrame, column: str = "signup_date", layout: str | None = None) -> DataFrame:
    return parse_dates(customers, column, layout)


def parse_order_dates(orders: DataFrame, column: str = "order_date", layout: str | None = None) -> DataFrame:
    """Parse the order dates of the orders kept by :func:`valid_orders`."""
    return parse_dates(valid_orders(orders), column, layout)


def parse_rate_dates(rates: DataFrame, column: str = "date", layout: str | None = None) -> DataFrame:
    return parse_dates(rates, column, layout)


def normalize_phones(customers: DataFrame, column: str = "phone") -> DataFrame:
    """Digits only, any script; NULL stays NULL, text without digits becomes ''."""
    return customers.withColumn(column, digits_only(column))


def default_emails(customers: DataFrame, column: str = "email", default: str = DEFAULT_EMAIL) -> DataFrame:
    """NULL, empty or whitespace-only emails become ``default``; others stay as typed."""
    return customers.withColumn(column, F.when(is_unicode_blank(column), F.lit(default)).otherwise(F.col(column)))


def version_rank(signup: str | Column = "signup_date", tiebreak: tuple[str, ...] = ("full_name", "email", "phone")) -> Column:
    """Ordering key of a customer version; the greatest is the one to keep.

    An undated version ranks above every date, then later dates win, then the
    greatest tie-break columns in code-point order with NULL lowest (Spark's
    struct ordering), so any partitioning gives the same winner.
    """
    s = col_of(signup)
    return F.struct(s.isNull().alias("undated"), s.alias("signup"), *[F.col(c) for c in tiebreak])


def latest_customers(
    customers: DataFrame, key: str = "customer_id", signup: str = "signup_date", layout: str | None = None
) -> DataFrame:
    """One whole row per key (all NULL keys form one row): the highest-ranked version.

    Expressed as a max-of-struct aggregation, so each map task reduces its rows
    to one per key before the shuffle: a key holding a third of all rows costs
    one row per task on the wire, not a third of the table in one task.
    """
    parsed = parse_signup_dates(customers, signup, layout)
    others = [c for c in parsed.columns if c != key]
    tiebreak = tuple(c for c in ("full_name", "email", "phone") if c in others)
    rest = [c for c in others if c not in tiebreak and c != signup]
    best = F.max(F.struct(version_rank(signup, tiebreak).alias("rank"), *[F.col(c) for c in rest])).alias("best")
    out = parsed.groupBy(key).agg(best)
    cols = [F.col(key)]
    for c in parsed.columns:
        if c == key:
            continue
        if c == signup:
            cols.append(F.col("best.rank.signup").alias(signup))
        elif c in tiebreak:
            cols.append(F.col(f"best.rank.{c}").alias(c))
        else:
            cols.append(F.col(f"best.{c}").alias(c))
    return out.select(*cols)
