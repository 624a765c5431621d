"""Reports over the star schema against brute-force answers computed in Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from clvflow.plans import marts, reports
from clvflow.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(request, spark, data_root):
    src = Sources(spark, os.path.join(data_root, request.param))
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    return dim, fct


def test_rfm_scores_match_brute_force(star):
    dim, fct = star
    report = marts.clv_report(dim, fct, sort=False)
    got = {r.customer_id: r for r in reports.rfm_scores(report, fct).collect()}
    n = len(got)

    def scores(values):
        return {k: 1 + math.floor(5 * sum(1 for w in values.values() if w < v) / n) for k, v in values.items()}

    r = scores({k: -row.recency_days for k, row in got.items()})
    f = scores({k: row.frequency for k, row in got.items()})
    m = scores({k: row.monetary for k, row in got.items()})
    for k, row in got.items():
        assert (row.r_score, row.f_score, row.m_score) == (r[k], f[k], m[k])
        assert row.rfm_cell == f"{r[k]}{f[k]}{m[k]}"


def test_report_laws(star):
    dim, fct = star
    report = marts.clv_report(dim, fct).collect()
    assert len(report) == dim.count()
    known = {r.customer_id for r in dim.collect() if r.customer_id is not None}
    order_ids = sum(1 for r in fct.collect() if r.customer_id in known and r.order_id is not None)
    assert sum(r.total_orders_placed for r in report) == order_ids
    values = [r.lifetime_value_usd for r in report]
    assert values == sorted(values, reverse=True)


def test_top_customers_per_cohort(star):
    dim, fct = star
    report = marts.clv_report(dim, fct, sort=False).collect()
    by_cohort = {}
    for r in report:
        by_cohort.setdefault(r.customer_cohort, []).append(r)
    want = Counter()
    for cohort, rows in by_cohort.items():
        rows.sort(key=lambda r: (-r.lifetime_value_usd, r.customer_id is None, r.customer_id or 0))
        for i, r in enumerate(rows[:10]):
            want[(cohort, i + 1, r.customer_id)] += 1
    got = Counter((r.customer_cohort, r.rank, r.customer_id) for r in reports.top_customers_per_cohort(marts.clv_report(dim, fct, sort=False)).collect())
    assert got == want


def test_churn_flags_on_small_rows(spark):
    import datetime as dt

    schema = (
        "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DOUBLE, "
        "currency STRING, status STRING, usd_amount DOUBLE"
    )
    d = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    rows = [
        (1, 1, d(0), 1.0, "USD", "X", 1.0),  # customer 1: gaps of 10 days, last order 70 days before the end
        (2, 1, d(10), 1.0, "USD", "X", 1.0),
        (3, 1, d(20), 1.0, "USD", "X", 1.0),
        (4, 2, d(50), 1.0, "USD", "X", 1.0),  # customer 2: 40-day gap, last order 40 days before the end
        (5, 2, d(90), 1.0, "USD", "X", 1.0),
        (6, 3, d(5), 1.0, "USD", "X", 1.0),  # customer 3: one order, held to the pooled gap
        (7, 4, d(90), 1.0, "USD", "X", 1.0),  # customer 4: two orders on the same day, the last day
        (8, 4, d(90), 1.0, "USD", "X", 1.0),
        (9, 2, None, 1.0, "USD", "X", 1.0),  # undated and anonymous rows do not count
        (10, None, d(200), 1.0, "USD", "X", 1.0),
        (11, 5, d(130), 1.0, "USD", "X", 1.0),  # customer 5 sets the last order day
    ]
    got = {r.customer_id: r for r in reports.customer_churn_flags(spark.createDataFrame(rows, schema)).collect()}
    end = 130
    pooled = (20 + 40 + 0) / (2 + 1 + 1)
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].mean_gap_days == 10.0 and got[1].days_since_last == end - 20 and got[1].at_risk
    assert got[2].orders == 2 and got[2].mean_gap_days == 40.0 and got[2].days_since_last == 40 and not got[2].at_risk
    assert got[3].mean_gap_days is None and got[3].at_risk == (end - 5 > 3 * pooled)
    # orders of a single day tell no usual gap, so the pooled one decides
    assert got[4].mean_gap_days == 0.0 and got[4].days_since_last == 40 and got[4].at_risk == (40 > 3 * pooled)
    assert got[5].days_since_last == 0 and not got[5].at_risk
    assert got[1].first_order_day == dt.date(2024, 1, 1) and got[1].last_order_day == dt.date(2024, 1, 21)
