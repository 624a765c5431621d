"""How customers' orders and value develop month by month, and what lies between gross and net revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.functions.columns import MONEY, bare_code, cents, money_beyond_sum, money_exact_sum, year_month
from clvflow.operators.cleaning import parse_order_dates, parse_rate_dates
from clvflow.operators.currency import orders_in_usd
from clvflow.operators.quotes import fill_forward, restated_orders
from clvflow.operators.skew import hot_keys, lookup_join
from clvflow.operators.versions import order_version_rank
from clvflow.plans.marts import DIM_CUSTOMERS_SQL, FACT_COLUMNS, FCT_ORDERS_SQL, PARSE_ORDER_DATES_SQL, PARSE_RATE_DATES_SQL, SQL_BLANK, build_dim, build_fct
from clvflow.sources.tables import Sources

# Reference SQL (DuckDB) over the raw tables and, for restated orders, a view rate_quotes.
RESTATED_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, customer_id,
                  CASE WHEN order_date IS NULL OR order_date = '' THEN NULL ELSE CAST(order_date AS TIMESTAMP) END AS order_date,
                  total_amount, currency, status, ingested_at, row_number() OVER () AS n
           FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)),
q AS (SELECT currency, rate_to_usd, source, quoted_at,
             CASE WHEN date IS NULL OR date = '' THEN NULL ELSE CAST(date AS TIMESTAMP) END AS date
      FROM rate_quotes WHERE NOT isnan(rate_to_usd) AND NOT regexp_full_match(currency, '{SQL_BLANK}'))
SELECT any_value(o.order_id), any_value(o.customer_id), any_value(o.order_date), any_value(o.total_amount), any_value(o.currency), any_value(o.status),
       any_value(o.total_amount) * coalesce(first(q.rate_to_usd ORDER BY q.quoted_at DESC, q.rate_to_usd DESC)
                                            FILTER (q.quoted_at <= o.ingested_at), 1) AS booked_usd_amount,
       any_value(o.total_amount) * coalesce(first(q.rate_to_usd ORDER BY q.quoted_at DESC, q.rate_to_usd DESC), 1) AS restated_usd_amount,
       first(q.source ORDER BY q.quoted_at DESC, q.rate_to_usd DESC, q.source DESC NULLS LAST) AS rate_source
FROM o LEFT JOIN q ON o.currency = q.currency AND o.order_date IS NOT DISTINCT FROM q.date
GROUP BY o.n
"""

FILLED_FORWARD_SQL = f"""
WITH r AS ({PARSE_RATE_DATES_SQL}),
usable AS (SELECT currency, CAST(date AS DATE) AS day, max(rate_to_usd) AS rate FROM r
           WHERE date IS NOT NULL AND NOT isnan(rate_to_usd) AND NOT regexp_full_match(currency, '{SQL_BLANK}') GROUP BY ALL),
f AS (SELECT o.*, NOT isnan(r.rate_to_usd) AND NOT regexp_full_match(o.currency, '{SQL_BLANK}') AS converted,
             CASE WHEN converted THEN o.total_amount * r.rate_to_usd ELSE o.total_amount END AS usd_amount
      FROM ({PARSE_ORDER_DATES_SQL}) AS o LEFT JOIN r ON o.currency = r.currency AND o.order_date IS NOT DISTINCT FROM r.date)
SELECT f.* EXCLUDE (converted), u.day AS rate_day, coalesce(f.total_amount * u.rate, f.usd_amount) AS filled_usd_amount
FROM f ASOF LEFT JOIN usable AS u
  ON CASE WHEN coalesce(f.converted, false) THEN NULL ELSE f.currency END = u.currency AND CAST(f.order_date AS DATE) >= u.day
"""

CLV_HISTORY_SQL = f"""
WITH f AS (SELECT *, date_trunc('month', order_date) AS month FROM ({FCT_ORDERS_SQL}) AS fct WHERE order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS since FROM f
          WHERE customer_id IN (SELECT customer_id FROM ({DIM_CUSTOMERS_SQL}) AS dim WHERE customer_id IS NOT NULL) GROUP BY 1),
months AS (SELECT customer_id, unnest(generate_series(since::TIMESTAMP, (SELECT max(month) FROM f)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM first),
sums AS (SELECT m.customer_id, m.month, count(f.order_id) AS orders, coalesce(sum(CAST(f.usd_amount AS DECIMAL(28,8))), 0) AS usd
         FROM months AS m LEFT JOIN f ON f.customer_id = m.customer_id AND f.month = m.month GROUP BY ALL)
SELECT customer_id, strftime(month, '%Y-%m') AS order_month, orders, CAST(round(usd, 2) AS DOUBLE) AS usd_total,
       CAST(sum(orders) OVER w AS BIGINT) AS orders_to_date, CAST(round(sum(usd) OVER w, 2) AS DOUBLE) AS lifetime_value_usd
FROM sums WINDOW w AS (PARTITION BY customer_id ORDER BY month)
"""

CUSTOMER_MOVEMENTS_SQL = f"""
WITH f AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(CAST(usd_amount AS DECIMAL(28,8))) AS usd
           FROM ({FCT_ORDERS_SQL}) AS fct WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM f)::TIMESTAMP, (SELECT max(month) FROM f)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month),
kinds AS (SELECT a.month, a.usd, CASE WHEN a.month = min(a.month) OVER (PARTITION BY a.customer_id) THEN 'new'
                                      WHEN b.month IS NOT NULL THEN 'retained' ELSE 'returned' END AS kind
          FROM f AS a LEFT JOIN f AS b ON a.customer_id = b.customer_id AND b.month = a.month - INTERVAL 1 MONTH),
lost AS (SELECT (a.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM f AS a
         ANTI JOIN f AS b ON a.customer_id = b.customer_id AND b.month = a.month + INTERVAL 1 MONTH GROUP BY 1)
SELECT strftime(m.month, '%Y-%m') AS order_month, count(k.kind) AS active_customers,
       count(*) FILTER (kind = 'new') AS new_customers, count(*) FILTER (kind = 'retained') AS retained_customers,
       count(*) FILTER (kind = 'returned') AS returned_customers, coalesce(any_value(l.n), 0) AS lost_customers,
       CAST(round(coalesce(sum(usd) FILTER (kind = 'new'), 0), 2) AS DOUBLE) AS new_usd,
       CAST(round(coalesce(sum(usd) FILTER (kind = 'retained'), 0), 2) AS DOUBLE) AS retained_usd,
       CAST(round(coalesce(sum(usd) FILTER (kind = 'returned'), 0), 2) AS DOUBLE) AS returned_usd
FROM months AS m LEFT JOIN kinds AS k USING (month) LEFT JOIN lost AS l USING (month) GROUP BY m.month
"""


def _bare_code_sql(column: str) -> str:
    return f"upper(regexp_replace({column}, '^{SQL_BLANK}|{SQL_BLANK}$', '', 'g'))"


REVENUE_BRIDGE_SQL = f"""
WITH r AS ({PARSE_RATE_DATES_SQL}),
f AS (SELECT o.*, coalesce(NOT isnan(r.rate_to_usd) AND NOT regexp_full_match(o.currency, '{SQL_BLANK}'), false) AS converted,
             CASE WHEN converted THEN o.total_amount * r.rate_to_usd ELSE o.total_amount END AS usd
      FROM (SELECT *, CASE WHEN order_date = '' THEN NULL ELSE CAST(order_date AS TIMESTAMP) END AS at
            FROM raw_orders WHERE total_amount > 0 AND NOT isnan(total_amount)) AS o
      LEFT JOIN r ON o.currency = r.currency AND o.at IS NOT DISTINCT FROM r.date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
               currency DESC NULLS LAST, customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, converted DESC, usd DESC) AS place FROM f),
told AS (SELECT usd, CASE
    WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
    WHEN order_id IS NOT NULL AND place > 1 THEN 'repeated'
    WHEN {_bare_code_sql('status')} IN ('CANCELLED', 'REFUNDED') THEN 'cancelled'
    WHEN NOT converted AND {_bare_code_sql('currency')} NOT IN ('', 'USD') THEN 'face_value' ELSE 'net' END AS category FROM ranked)
SELECT c.category, count(usd) AS fact_rows, CAST(round(coalesce(sum(CAST(usd AS DECIMAL(28,8))), 0), 2) AS DOUBLE) AS usd_total
FROM (VALUES ('unknown_customer'), ('repeated'), ('cancelled'), ('face_value'), ('net')) AS c(category) LEFT JOIN told USING (category)
GROUP BY c.category
"""


def _customer_months(fct: DataFrame) -> DataFrame:
    """Dated fact rows summed per non-NULL customer id and month (its first day)."""
    dated = fct.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("customer_id", F.trunc("order_date", "MM").alias("month")).agg(
        F.count("order_id").alias("orders"), money_exact_sum("usd_amount").alias("exact"), money_beyond_sum("usd_amount").alias("beyond")
    )


def _months(first: Column, last: Column) -> Column:
    """All months from ``first`` to ``last``, one row each."""
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def clv_history(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Orders and value of each known customer per month and to date, from the first order's month to the fact's last.

    The fact is summed per customer and month first. Months without orders are then
    filled in between a customer's neighbouring rows, so nothing is joined back.
    """
    last = fct.agg(F.trunc(F.max("order_date"), "MM")).first()[0]
    known = _customer_months(fct).join(dim.select("customer_id"), "customer_id", "left_semi")
    timeline = Window.partitionBy("customer_id").orderBy("month")
    run = known.select(
        "*",
        F.sum("orders").over(timeline).alias("orders_to_date"),
        F.sum("exact").over(timeline).alias("_exact"),
        F.sum("beyond").over(timeline).alias("_beyond"),
        F.add_months(F.coalesce(F.lead("month").over(timeline), F.add_months(F.lit(last), 1)), -1).alias("_until"),
    )
    rows = run.withColumn("_month", _months(F.col("month"), F.col("_until")))
    own = F.col("_month") == F.col("month")
    return rows.select(
        "customer_id",
        year_month("_month").alias("order_month"),
        F.when(own, F.col("orders")).otherwise(0).alias("orders"),
        F.when(own, cents("exact", "beyond")).otherwise(0.0).alias("usd_total"),
        "orders_to_date",
        cents("_exact", "_beyond").alias("lifetime_value_usd"),
    )


def customer_movements(fct: DataFrame) -> DataFrame:
    """Per month from the first to the last with orders: new, retained, returned and lost customers, and their revenue.

    A customer's months are compared with their neighbours only; every month then adds
    up from partial sums.
    """
    timeline = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(timeline), F.lead("month").over(timeline)
    kind = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "retained").otherwise("returned")
    stays = F.coalesce(after == F.add_months("month", 1), F.lit(False))
    months = _customer_months(fct).select("month", "exact", "beyond", kind.alias("kind"), stays.alias("_stays"))
    here = F.struct("month", "kind", "exact", "beyond")
    gone = F.struct(F.add_months("month", 1).alias("month"), F.lit("lost").alias("kind"), F.lit(None).cast("decimal(38,8)").alias("exact"), F.lit(None).cast("double").alias("beyond"))
    events = months.select(F.inline(F.when(F.col("_stays"), F.array(here)).otherwise(F.array(here, gone))))
    kinds = ("new", "retained", "returned")

    def of(name: str) -> Column:
        return F.col("kind") == name

    sums = events.groupBy("month").agg(
        *[F.count(F.when(of(k), 1)).alias(f"{k}_customers") for k in (*kinds, "lost")],
        *[F.sum(F.when(of(k), F.col(part))).alias(f"_{k}_{part}") for k in kinds for part in ("exact", "beyond")],
    )
    active = sum((F.col(f"{k}_customers") for k in kinds), F.lit(0))
    # From here on there is one row per month.
    calendar = Window.orderBy("month")
    whole = calendar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = sums.select(
        "*",
        F.max(F.when(active > 0, F.col("month"))).over(whole).alias("_last"),
        F.coalesce(F.add_months(F.lead("month").over(calendar), -1), "month").alias("_until"),
    )
    filled = filled.filter("month <= _last").withColumn("_month", _months(F.col("month"), F.least("_until", "_last")))
    own = F.col("_month") == F.col("month")
    counts = [F.when(own, c).otherwise(0).cast("bigint") for c in (active, *[F.col(f"{k}_customers") for k in (*kinds, "lost")])]
    names = ["active_customers", *[f"{k}_customers" for k in (*kinds, "lost")]]
    return filled.select(
        year_month("_month").alias("order_month"),
        *[c.alias(n) for c, n in zip(counts, names)],
        *[F.when(own, cents(f"_{k}_exact", f"_{k}_beyond")).otherwise(0.0).alias(f"{k}_usd") for k in kinds],
    )


CATEGORIES = ("unknown_customer", "repeated", "cancelled", "face_value", "net")


def revenue_bridge(raw_customers: DataFrame, raw_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows and US dollars of the order fact per category, from all rows down to net revenue.

    A row counts in the first category that applies: its customer is unknown; it repeats
    an order that another row stands for; it was cancelled or refunded; it is in foreign
    money that found no rate; or it is net revenue. An order's latest version stands for
    it. That is one maximum per order id, so versions are never sorted or gathered.

    Only sums per customer meet the known customers, not order rows. Repeats are what is
    left of all rows without the standing ones.
    """
    orders = parse_order_dates(raw_orders.withColumn("_version", order_version_rank()))
    fact = orders_in_usd(orders, parse_rate_dates(rates), keep_rate=True)
    ids = raw_customers.select("customer_id").filter("customer_id is not null").distinct().withColumn("_known", F.lit(True))
    hot = hot_keys(raw_orders.select("customer_id"), "customer_id")
    foreign = F.coalesce(~bare_code("currency").isin("", "USD"), F.lit(False))
    own = F.when(bare_code("status").isin("CANCELLED", "REFUNDED"), "cancelled").when(~F.col("converted") & foreign, "face_value").otherwise("net")

    def per_customer(rows: DataFrame, category: Column, stands: bool) -> DataFrame:
        """Sums per category. Each amount that no decimal can hold has its own row, since it can't be taken off a sum."""
        amounts = rows.select("customer_id", category.alias("category"), "usd_amount", F.col("usd_amount").try_cast(MONEY).alias("exact"))
        beyond = F.when(F.col("exact").isNull(), F.col("usd_amount")).alias("beyond")
        sums = amounts.groupBy("customer_id", "category", beyond).agg(F.count(F.lit(1)).alias("rows"), F.sum("exact").alias("exact"))
        return sums.withColumn("stands", F.lit(stands))

    best = F.max(F.struct("_version", "converted", "usd_amount")).alias("best")
    latest = fact.filter("order_id is not null").groupBy("order_id").agg(best).select("best._version.*", "best.converted", "best.usd_amount")
    # Rows without an order id stand for themselves.
    every = per_customer(fact, F.when(F.col("order_id").isNull(), own).otherwise("repeated"), stands=False)
    told = lookup_join(every.unionByName(per_customer(latest, own, stands=True)), ids, "customer_id", "left", hot=hot)

    known, stands = F.col("_known").isNotNull(), F.col("stands")
    standing = F.when(known, F.array("category", F.lit("repeated")))
    others = F.array(F.when(known, F.col("category")).otherwise("unknown_customer"))
    counted = told.withColumn("category", F.explode(F.when(stands, standing).otherwise(others)))
    taken_off = stands & (F.col("category") == "repeated")
    sums = counted.groupBy("category", "beyond").agg(*[F.sum(F.when(taken_off, -F.col(c)).otherwise(F.col(c))).alias(c) for c in ("rows", "exact")])

    names = F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category")
    zeros = raw_orders.sparkSession.range(1).select(names, F.lit(0).cast("bigint").alias("rows"))
    whole = sums.filter("rows > 0").unionByName(zeros, allowMissingColumns=True).groupBy("category")
    return whole.agg(F.sum("rows").alias("fact_rows"), cents(F.sum("exact"), F.sum(F.col("rows") * F.col("beyond"))).alias("usd_total"))


# ---------------------------------------------------------------------------
# Runs over a source folder
# ---------------------------------------------------------------------------


def run_clv_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv_history(build_dim(spark, source_dir), build_fct(spark, source_dir))


def run_customer_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_movements(build_fct(spark, source_dir))


def run_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return revenue_bridge(src.customers(), src.orders(keep_extra=True), src.rates())


def run_restated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact at the rates known when orders arrived, and at today's."""
    src = Sources(spark, source_dir)
    orders = parse_order_dates(src.orders(keep_extra=True).select(*FACT_COLUMNS[:-1], "ingested_at"))
    return restated_orders(orders, parse_rate_dates(src.quotes())).drop("ingested_at")


def run_rate_fill_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact beside amounts at the last quoted rate, where the day itself has none."""
    src = Sources(spark, source_dir)
    rates = parse_rate_dates(src.rates())
    fact = orders_in_usd(parse_order_dates(src.orders()), rates, keep_rate=True).select(*FACT_COLUMNS, "converted")
    return fill_forward(fact, rates).drop("converted")
