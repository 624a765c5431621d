"""Linked customer groups against a brute-force union-find, and the sketch
queries against exact answers within their stated error.

All names, emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from clvflow.operators.linking import linked_customer_groups
from clvflow.plans import distribution, marts
from clvflow.sources.tables import RAW_CUSTOMERS, Sources


def brute_force_groups(rows):
    """Union-find over every pair of customers sharing a usable email or phone."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def email_key(e):
        k = (e or "").strip().lower()
        return None if k in ("", "unknown@domain.com") else k

    for a in rows:
        for b in rows:
            same_email = email_key(a[2]) is not None and email_key(a[2]) == email_key(b[2])
            same_phone = a[3] is not None and len(a[3]) >= 7 and a[3] == b[3]
            if same_email or same_phone:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_linked_groups_small_chain(spark):
    rows = [
        (1, "A", "a@example.com", "5550001111", "2023-01-01"),
        (2, "B", " A@Example.com ", "5550002222", "2023-01-01"),  # same email as 1 after trim and lower case
        (3, "C", "c@example.com", "5550002222", "2023-01-01"),  # same phone as 2: chain to 1
        (4, "D", None, "123", "2023-01-01"),  # short phone and default email: alone
        (5, "E", None, "123", "2023-01-01"),
        (6, "F", "f@example.com", None, "2023-01-01"),
        (None, "G", "a@example.com", None, "2023-01-01"),  # no id: left out
    ]
    dim = marts.dim_customers(spark.createDataFrame(rows, RAW_CUSTOMERS))
    got = {r.customer_id: (r.group_id, r.group_size) for r in linked_customer_groups(dim).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_linked_groups_match_brute_force(spark, data_root):
    for folder in ("sf0.001", "odd"):
        dim = marts.dim_customers(Sources(spark, os.path.join(data_root, folder)).customers())
        rows = [tuple(r) for r in dim.filter(F.col("customer_id").isNotNull()).collect()]
        got = {r.customer_id: (r.group_id, r.group_size) for r in linked_customer_groups(dim).collect()}
        assert got == brute_force_groups(rows)


def within_rank(values, q, v, tol=0.01):
    """Is ``v`` a value whose 1-based ascending positions reach ceil(q n) within tol n?"""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(positions) and min(abs(p - target) for p in positions) <= max(tol * n, 0) + 1e-9


def test_amount_quantiles_within_rank_error(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    got = distribution.approx_amount_quantiles(src.orders()).collect()
    amounts = {}
    for r in src.orders().filter((F.col("total_amount") > 0) & ~F.isnan("total_amount")).select("currency", "total_amount").collect():
        amounts.setdefault(r.currency, []).append(r.total_amount)
    assert {(r.currency, r.quantile) for r in got} == {(c, q) for c in amounts for q in (0.5, 0.95)}
    for r in got:
        assert within_rank(amounts[r.currency], r.quantile, r.value)


def test_clv_quantiles_and_distinct_counts(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    report = marts.clv_report(dim, fct, sort=False)
    values = [r.lifetime_value_usd for r in report.collect()]
    for r in distribution.approx_clv_quantiles(report).collect():
        assert within_rank(values, r.quantile, r.value)
    exact = {
        r.order_month: r.n
        for r in fct.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.order_month: r.approx_customers for r in distribution.approx_distinct_customers_by_month(fct).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n
