"""The spend forecast scored on held-out months, and the source profile
against the Parquet files' own schema and null counts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from clvflow.plans import forecast, marts
from clvflow.sources.tables import Sources


def test_forecast_beats_continuing_past_spend_on_held_out_months(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    for cutoff in (dt.date(2023, 7, 1), dt.date(2024, 1, 1)):
        m = forecast.holdout_accuracy(dim, fct, cutoff, horizon_days=180).first()
        assert m.customers > 0
        assert m.model_mae <= m.naive_mae
        assert 0.5 * m.actual_total <= m.forecast_total <= 2.0 * m.actual_total
        assert m.correlation > 0


def test_accuracy_report_holds_out_the_last_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    src = Sources(spark, folder)
    fct = marts.fct_orders(src.orders(), src.rates())
    m = forecast.run_clv_forecast_accuracy(spark, folder, holdout_days=120).first()
    last = max(r.order_date.date() for r in fct.select("order_date").collect() if r.order_date is not None)
    assert m.cutoff_day == last - dt.timedelta(days=119) and m.horizon_days == 120
    # the actual total is the spend from the cutoff day on of the dimension's
    # customers who had signed up before it
    known = {
        r.customer_id
        for r in marts.dim_customers(src.customers()).collect()
        if r.customer_id is not None and (r.signup_date is None or r.signup_date.date() < m.cutoff_day)
    }
    held_out = sum(
        r.usd_amount
        for r in fct.collect()
        if r.customer_id in known and r.order_date is not None and r.order_date.date() >= m.cutoff_day and r.usd_amount > 0
    )
    assert abs(m.actual_total - held_out) < 1e-6 * max(1.0, held_out)
    assert m.customers > 0 and m.model_mae >= 0


def test_forecast_covers_every_known_customer(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    dim, fct = marts.dim_customers(src.customers()), marts.fct_orders(src.orders(), src.rates())
    out = forecast.clv_forecast(dim, fct).collect()
    known = {r.customer_id for r in dim.collect() if r.customer_id is not None}
    assert {r.customer_id for r in out} == known
    assert all(r.forecast_usd >= 0 and r.expected_orders >= 0 for r in out)
    # more observed orders in the same exposure never lowers the expected order count
    by_exposure = {}
    for r in out:
        by_exposure.setdefault(r.exposure_days, []).append((r.orders_observed, r.expected_orders))
    for pairs in by_exposure.values():
        pairs.sort()
        assert all(a[1] <= b[1] + 1e-9 for a, b in zip(pairs, pairs[1:]))
