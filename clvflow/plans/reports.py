"""Reports over the star schema: revenue by month, status and currency,
cohort views, customer spans and scores, and the analyst order mart.

Every report aggregates the order fact before it meets the dimension, so a
customer or month holding a large share of the orders is reduced by map-side
partial aggregation and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.functions.columns import (
    DEFAULT_EMAIL,
    cents,
    count_where,
    money_beyond_sum,
    money_exact_sum,
    money_sum,
    year_month,
)
from clvflow.operators.cleaning import parse_order_dates, parse_rate_dates
from clvflow.operators.currency import orders_in_usd
from clvflow.operators.ranking import bucket_scores
from clvflow.operators.skew import hot_keys, lookup_join
from clvflow.plans.marts import (
    DIM_CUSTOMERS_SQL,
    FACT_COLUMNS,
    FCT_ORDERS_SQL,
    PARSE_ORDER_DATES_SQL,
    PARSE_RATE_DATES_SQL,
    SQL_BLANK,
    build_dim,
    build_fct,
    clv_report,
)
from clvflow.sources.tables import Sources


# Reference SQL (DuckDB) over views raw_customers, raw_orders and exchange_rates,
# stating what the reports of this module return.
MONEY_SUM_SQL = "CAST(round(coalesce(sum(CAST(usd_amount AS DECIMAL(28,8))), 0), 2) AS DOUBLE)"

MONTHLY_REVENUE_USD_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS fact_rows, count(order_id) AS orders,
       count(DISTINCT customer_id) AS customers, {MONEY_SUM_SQL} AS usd_total
FROM ({FCT_ORDERS_SQL}) AS fct GROUP BY order_month
"""

REVENUE_BY_STATUS_SQL = f"""
SELECT status, count(*) AS fact_rows, {MONEY_SUM_SQL} AS usd_total
FROM ({FCT_ORDERS_SQL}) AS fct GROUP BY status
"""

CUSTOMER_ORDER_SPAN_SQL = f"""
SELECT customer_id, count(order_id) AS orders, min(order_date) AS first_order_at,
       max(order_date) AS last_order_at, {MONEY_SUM_SQL} AS usd_total
FROM ({FCT_ORDERS_SQL}) AS fct WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CHURN_MULTIPLE = 3

CUSTOMER_CHURN_FLAGS_SQL = f"""
WITH days AS (
    SELECT customer_id, CAST(min(order_date) AS DATE) AS day FROM ({FCT_ORDERS_SQL}) AS fct
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id, CASE WHEN order_id IS NULL THEN order_date END),
per AS (SELECT customer_id, count(*) AS orders, min(day) AS first_day, max(day) AS last_day
        FROM days GROUP BY customer_id),
as_of AS (SELECT max(day) AS as_of_day FROM days),
pooled AS (SELECT sum(last_day - first_day)::DOUBLE / sum(orders - 1) AS gap FROM per WHERE orders > 1)
SELECT customer_id, orders, first_day AS first_order_day, last_day AS last_order_day,
       CASE WHEN orders > 1 THEN (last_day - first_day)::DOUBLE / (orders - 1) END AS mean_gap_days,
       as_of_day - last_day AS days_since_last,
       coalesce(as_of_day - last_day > {CHURN_MULTIPLE} * coalesce(
           CASE WHEN last_day > first_day THEN (last_day - first_day)::DOUBLE / (orders - 1) END, pooled.gap), false) AS at_risk
FROM per, as_of, pooled
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT d.customer_id, d.full_name, d.signup_date FROM ({DIM_CUSTOMERS_SQL}) AS d
WHERE d.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({FCT_ORDERS_SQL}) AS f WHERE f.customer_id = d.customer_id)
"""

COHORT_REVENUE_MATRIX_SQL = f"""
SELECT strftime(d.signup_date, '%Y-%m') AS customer_cohort, strftime(f.order_date, '%Y-%m') AS order_month,
       count(f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(round(coalesce(sum(CAST(f.usd_amount AS DECIMAL(28,8))), 0), 2) AS DOUBLE) AS usd_total
FROM ({FCT_ORDERS_SQL}) AS f JOIN ({DIM_CUSTOMERS_SQL}) AS d ON f.customer_id = d.customer_id
GROUP BY customer_cohort, order_month
"""

SIGNUP_TO_FIRST_ORDER_SQL = f"""
SELECT d.customer_id, strftime(d.signup_date, '%Y-%m') AS customer_cohort,
       CAST(min(f.order_date) AS DATE) AS first_order_day,
       CAST(CAST(min(f.order_date) AS DATE) - CAST(d.signup_date AS DATE) AS INTEGER) AS days_to_first_order
FROM ({DIM_CUSTOMERS_SQL}) AS d JOIN ({FCT_ORDERS_SQL}) AS f ON f.customer_id = d.customer_id
WHERE d.signup_date IS NOT NULL AND f.order_date IS NOT NULL
GROUP BY d.customer_id, d.signup_date
"""

COHORT_RETENTION_SQL = f"""
WITH d AS (
    SELECT customer_id, strftime(signup_date, '%Y-%m') AS customer_cohort,
           year(signup_date) * 12 + month(signup_date) AS s_idx
    FROM ({DIM_CUSTOMERS_SQL}) AS dim WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL),
sizes AS (SELECT customer_cohort, count(*) AS cohort_size FROM d GROUP BY customer_cohort),
act AS (
    SELECT DISTINCT d.customer_cohort, d.customer_id,
           CAST(year(f.order_date) * 12 + month(f.order_date) - d.s_idx AS INTEGER) AS months_since_signup
    FROM d JOIN ({FCT_ORDERS_SQL}) AS f ON f.customer_id = d.customer_id WHERE f.order_date IS NOT NULL)
SELECT a.customer_cohort, a.months_since_signup, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM act AS a JOIN sizes AS s USING (customer_cohort)
GROUP BY a.customer_cohort, a.months_since_signup, s.cohort_size
"""

DIM_CONTACT_QUALITY_SQL = f"""
SELECT count(*) AS dim_rows,
       count(*) FILTER (WHERE email = 'unknown@domain.com') AS default_emails,
       count(*) FILTER (WHERE phone IS NULL) AS null_phones,
       count(*) FILTER (WHERE phone = '') AS empty_phones,
       count(*) FILTER (WHERE length(phone) BETWEEN 1 AND 6) AS short_phones,
       count(*) FILTER (WHERE signup_date IS NULL) AS undated_customers
FROM ({DIM_CUSTOMERS_SQL}) AS dim
"""


CONVERSION_OUTCOMES_SQL = f"""
WITH o AS ({PARSE_ORDER_DATES_SQL}), r AS ({PARSE_RATE_DATES_SQL}),
j AS (
    SELECT o.currency, o.total_amount,
           o.currency IS NOT NULL AND NOT regexp_full_match(o.currency, '{SQL_BLANK}')
               AND r.rate_to_usd IS NOT NULL AND NOT isnan(r.rate_to_usd) AS converted,
           r.rate_to_usd
    FROM o LEFT JOIN r ON o.currency = r.currency AND o.order_date IS NOT DISTINCT FROM r.date)
SELECT currency, count(*) AS fact_rows,
       count(*) FILTER (WHERE converted) AS converted_rows,
       count(*) FILTER (WHERE NOT converted) AS fallback_rows,
       CAST(round(coalesce(sum(CAST(CASE WHEN converted THEN total_amount * rate_to_usd ELSE total_amount END
                                    AS DECIMAL(28,8))), 0), 2) AS DOUBLE) AS usd_total
FROM j GROUP BY currency
"""

ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT f.*, d.full_name, d.email, strftime(d.signup_date, '%Y-%m') AS customer_cohort
FROM ({FCT_ORDERS_SQL}) AS f
LEFT JOIN (SELECT * FROM ({DIM_CUSTOMERS_SQL}) AS dim WHERE customer_id IS NOT NULL) AS d
  ON f.customer_id = d.customer_id
"""


def conversion_outcomes(raw_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per fact currency: rows converted at a matched usable rate versus kept at face value."""
    orders = parse_order_dates(raw_orders.select(*FACT_COLUMNS[:-1]))
    fact = orders_in_usd(orders, parse_rate_dates(rates), keep_rate=True)
    return fact.groupBy("currency").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        count_where(F.col("converted")).alias("converted_rows"),
        count_where(~F.col("converted")).alias("fallback_rows"),
        money_sum("usd_amount").alias("usd_total"),
    )


def monthly_revenue_usd(fct: DataFrame) -> DataFrame:
    """Per order month (NULL for undated rows): rows, order ids, distinct customers, USD total."""
    return fct.groupBy(year_month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("usd_amount").alias("usd_total"),
    )


def revenue_by_status(fct: DataFrame) -> DataFrame:
    """Per exact status text (NULL as one group): rows and USD total."""
    return fct.groupBy("status").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        money_sum("usd_amount").alias("usd_total"),
    )


def customer_order_span(fct: DataFrame) -> DataFrame:
    """Per non-NULL customer id of the fact, known or not: order ids, first and last order, USD total."""
    return (
        fct.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
            money_sum("usd_amount").alias("usd_total"),
        )
    )


def customer_churn_flags(fct: DataFrame, multiple: float = CHURN_MULTIPLE) -> DataFrame:
    """Per customer id with a dated order: how long since the last order, against
    the customer's usual gap between orders, for retention campaigns.

    The usual gap is (last day - first day) / (orders - 1); a customer whose orders
    all fall on one day is held to the pooled gap of all repeat customers. A customer is at
    risk when the days since the last order, counted to the fact's last order
    day, exceed ``multiple`` usual gaps. One partial aggregate per customer and
    two one-row aggregates attached by broadcast; no per-order window.
    """
    dated = fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    # an order delivered twice is one order; rows without an order id count as one order per time
    order = F.when(F.col("order_id").isNull(), F.col("order_date"))
    dated = dated.groupBy("customer_id", "order_id", order.alias("_at")).agg(F.min("order_date").alias("order_date"))
    per = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.to_date(F.min("order_date")).alias("first_order_day"),
        F.to_date(F.max("order_date")).alias("last_order_day"),
    )
    span = F.datediff("last_order_day", "first_order_day")
    repeat = F.col("orders") > 1
    # the fact's last order day and the pooled gap, from the same per-customer
    # aggregate (its shuffle is reused), as one broadcast row
    stats = per.agg(
        F.max("last_order_day").alias("_as_of"),
        (F.sum(F.when(repeat, span)).cast("double") / F.sum(F.when(repeat, F.col("orders") - 1))).alias("_pooled_gap"),
    )
    own_gap = F.when(repeat, span.cast("double") / (F.col("orders") - 1))
    since = F.datediff("_as_of", "last_order_day")
    return (
        per.crossJoin(F.broadcast(stats))
        .select(
            "customer_id",
            "orders",
            "first_order_day",
            "last_order_day",
            own_gap.alias("mean_gap_days"),
            since.alias("days_since_last"),
            F.coalesce(since > F.lit(multiple) * F.coalesce(F.nullif(own_gap, F.lit(0.0)), F.col("_pooled_gap")), F.lit(False)).alias("at_risk"),
        )
    )


def customer_month_totals(fct: DataFrame) -> DataFrame:
    """Fact reduced to one row per known customer id and order month (NULL month kept)."""
    return (
        fct.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", year_month("order_date").alias("order_month"))
        .agg(
            F.count("order_id").alias("_orders"),
            money_exact_sum("usd_amount").alias("_usd"),
            money_beyond_sum("usd_amount").alias("_usd_beyond"),
        )
    )


def cohort_revenue_matrix(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Revenue by signup cohort and order month, for facts of known customers.

    The fact is first reduced to one row per customer and month; after the
    join each such row is one distinct customer of its (cohort, month) cell.
    """
    cohorts = dim.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", year_month("signup_date").alias("customer_cohort")
    )
    per_month = customer_month_totals(fct).join(cohorts, "customer_id", "inner")
    return per_month.groupBy("customer_cohort", "order_month").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        cents(F.sum("_usd"), F.sum("_usd_beyond")).alias("usd_total"),
    )


def _average_cents(total: str, count: str) -> Column:
    """``total`` / ``count`` rounded once, half away from zero, to 2 places.

    Decimal division rounds its own result first, so whole numbers are divided:
    the total in units of 1e-8 against the count in units of 1e-6.
    """
    units = F.abs(F.col(total)).cast("decimal(28,8)") * F.lit(100_000_000).cast("decimal(9,0)")
    doubled = units.cast("decimal(37,0)") * 2 + F.col(count).cast("decimal(19,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    twice = F.col(count).cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    return F.signum(F.col(total).cast("double")) * F.call_function("div", doubled, twice) / F.lit(100.0)


def cohort_summary(report: DataFrame) -> DataFrame:
    """Per signup cohort of the lifetime value report: customers, buyers, repeat buyers, orders, value."""
    value, beyond = money_exact_sum("lifetime_value_usd"), money_beyond_sum("lifetime_value_usd")
    average = F.coalesce(F.col("_beyond") / F.col("customers"), _average_cents("_value", "customers"))
    n = F.count(F.lit(1))
    return report.groupBy("customer_cohort").agg(
        n.alias("customers"),
        count_where(F.col("total_orders_placed") >= 1).alias("customers_with_orders"),
        count_where(F.col("total_orders_placed") >= 2).alias("repeat_customers"),
        F.sum("total_orders_placed").cast("bigint").alias("total_orders"),
        cents(value, beyond).alias("lifetime_value_usd"),
        value.alias("_value"),
        beyond.alias("_beyond"),
    ).withColumn("avg_lifetime_value_usd", average).drop("_value", "_beyond")


def top_customers_per_cohort(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable report rows of each cohort (ties by customer id, NULL last).

    A rank filter over a partitioned window lets Spark keep only the top ``k``
    rows per cohort in each task before the shuffle.
    """
    w = Window.partitionBy("customer_cohort").orderBy(
        F.desc("lifetime_value_usd"), F.asc_nulls_last("customer_id")
    )
    return (
        report.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "customer_cohort",
            F.col("rank").cast("int"),
            "customer_id",
            "full_name",
            "total_orders_placed",
            "lifetime_value_usd",
        )
    )


def signup_to_first_order(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Days from each dated customer's signup day to the day of their first dated order."""
    first = (
        fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.to_date(F.min("order_date")).alias("first_order_day"))
    )
    signed = dim.filter(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
    return signed.join(first, "customer_id", "inner").select(
        "customer_id",
        year_month("signup_date").alias("customer_cohort"),
        "first_order_day",
        F.datediff("first_order_day", F.to_date("signup_date")).cast("int").alias("days_to_first_order"),
    )


def dim_contact_quality(dim: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """One row of contact completeness counts over the cleaned dimension."""
    phone = F.col("phone")
    return dim.agg(
        F.count(F.lit(1)).alias("dim_rows"),
        count_where(F.col("email") == F.lit(default_email)).alias("default_emails"),
        count_where(phone.isNull()).alias("null_phones"),
        count_where(phone == F.lit("")).alias("empty_phones"),
        count_where(F.length(phone).between(1, 6)).alias("short_phones"),
        count_where(F.col("signup_date").isNull()).alias("undated_customers"),
    )


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Share of each signup cohort active in each month relative to signup."""
    signed = dim.filter(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()).select(
        "customer_id",
        year_month("signup_date").alias("customer_cohort"),
        _month_index("signup_date").alias("_signup_idx"),
    )
    active = (
        fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", _month_index("order_date").alias("_order_idx"))
        .distinct()
    )
    sizes = signed.groupBy("customer_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (
        active.join(signed, "customer_id", "inner")
        .groupBy("customer_cohort", (F.col("_order_idx") - F.col("_signup_idx")).cast("int").alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return cells.join(sizes, "customer_cohort", "inner").select(
        "customer_cohort",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def rfm_scores(report: DataFrame, fct: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 of every customer with a dated order.

    score = 1 + floor(5 * b / n), b being the scored customers with a strictly
    smaller value (strictly larger recency). :func:`bucket_scores` finds each
    score's first value from exact ranks computed over value ranges in
    parallel, instead of sorting the whole population in one task.
    """
    dated = fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    last = dated.groupBy("customer_id").agg(F.to_date(F.max("order_date")).alias("_last_day"))
    overall = fct.agg(F.to_date(F.max("order_date")).alias("_max_day"))
    scored = (
        report.filter(F.col("customer_id").isNotNull())
        .join(last, "customer_id", "inner")
        .join(F.broadcast(overall), how="cross")
        .select(
            "customer_id",
            F.datediff("_max_day", "_last_day").cast("int").alias("recency_days"),
            F.col("total_orders_placed").alias("frequency"),
            F.col("lifetime_value_usd").alias("monetary"),
        )
    ).checkpoint()
    n = scored.count()
    with_neg = scored.withColumn("_neg_recency", -F.col("recency_days"))
    scores = bucket_scores(with_neg, ["_neg_recency", "frequency", "monetary"], n, buckets)
    r_score, f_score, m_score = scores["_neg_recency"], scores["frequency"], scores["monetary"]
    return with_neg.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r_score.alias("r_score"),
        f_score.alias("f_score"),
        m_score.alias("m_score"),
    ).withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def orders_with_customers(dim: DataFrame, fct: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every fact row with its customer's name, email and signup cohort (NULL if unknown).

    Hot customer ids are salted so the guest-checkout account does not put a
    tenth of the fact into one join task. ``hot`` may pass these ids, counted
    in the raw orders, so that the fact is not built a second time to find them.
    """
    lookup = dim.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "full_name", "email", year_month("signup_date").alias("customer_cohort")
    )
    joined = lookup_join(fct, lookup, "customer_id", "left", hot=hot)
    return joined.select(*FACT_COLUMNS, "full_name", "email", "customer_cohort")


def customers_without_orders(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Dimension customers whose id appears on no fact row."""
    ordering = fct.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (
        dim.filter(F.col("customer_id").isNotNull())
        .join(ordering, "customer_id", "left_anti")
        .select("customer_id", "full_name", "signup_date")
    )


# ---------------------------------------------------------------------------
# Runs over a source folder
# ---------------------------------------------------------------------------


def run_conversion_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return conversion_outcomes(src.orders(), src.rates())


def run_monthly_revenue_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_usd(build_fct(spark, source_dir))


def run_revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_status(build_fct(spark, source_dir))


def run_customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_span(build_fct(spark, source_dir))


def run_customer_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_churn_flags(build_fct(spark, source_dir))


def run_cohort_revenue_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_revenue_matrix(build_dim(spark, source_dir), build_fct(spark, source_dir))


def run_cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_summary(clv_report(build_dim(spark, source_dir), build_fct(spark, source_dir), sort=False))


def run_top_customers_per_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_per_cohort(clv_report(build_dim(spark, source_dir), build_fct(spark, source_dir), sort=False))


def run_signup_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return signup_to_first_order(build_dim(spark, source_dir), build_fct(spark, source_dir))


def run_dim_contact_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_contact_quality(build_dim(spark, source_dir))


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(build_dim(spark, source_dir), build_fct(spark, source_dir))


def run_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    fct = build_fct(spark, source_dir)
    return rfm_scores(clv_report(build_dim(spark, source_dir), fct, sort=False), fct)


def run_orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    hot = hot_keys(Sources(spark, source_dir).orders().select("customer_id"), "customer_id")
    return orders_with_customers(build_dim(spark, source_dir), build_fct(spark, source_dir), hot)


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_without_orders(build_dim(spark, source_dir), build_fct(spark, source_dir))
