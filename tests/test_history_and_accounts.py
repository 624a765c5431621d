"""Monthly histories, rates over time and account merges: against reference SQL and by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import duck, rows_of, sql_rows

from clvflow.operators.audit import stage_row_counts
from clvflow.operators.merges import final_accounts
from clvflow.operators.quotes import fill_forward, restated_orders
from clvflow.plans import accounts, history, incremental, run_log
from clvflow.sources.tables import Sources

CASES = {
    "restated_orders": (history.run_restated_orders, history.RESTATED_ORDERS_SQL),
    "rate_fill_forward": (history.run_rate_fill_forward, history.FILLED_FORWARD_SQL),
    "clv_history": (history.run_clv_history, history.CLV_HISTORY_SQL),
    "customer_movements": (history.run_customer_movements, history.CUSTOMER_MOVEMENTS_SQL),
    "revenue_bridge": (history.run_revenue_bridge, history.REVENUE_BRIDGE_SQL),
    "fct_orders_by_day": (incremental.run_fct_orders_by_day, incremental.FCT_ORDERS_BY_DAY_SQL),
    "etl_run_log": (run_log.run_etl_run_log, run_log.RUN_LOG_SQL),
    "apply_customer_events": (accounts.run_apply_customer_events, accounts.CUSTOMER_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    source_dir = os.path.join(data_root, folder)
    run, sql = CASES[name]
    got, want = rows_of(run(spark, source_dir)), sql_rows(duck(source_dir), sql)
    assert len(got) == len(want)
    assert got == want


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_a_later_correction_leaves_booked_amounts_alone(spark):
    orders = spark.createDataFrame(
        [(1, at(5), 10.0, "EUR", at(5, 9)), (2, at(5), 10.0, "EUR", at(5, 1)), (3, at(5), 10.0, "EUR", at(9)), (4, None, 10.0, "GBP", at(5)), (5, at(5), 10.0, " ", at(9))],
        "order_id long, order_date timestamp_ntz, total_amount double, currency string, ingested_at timestamp_ntz",
    )
    quotes = [("EUR", 1.5, at(5), "a", at(5, 2)), ("EUR", 2.0, at(5), None, at(7)), ("EUR", 2.0, at(5), "b", at(7)), ("GBP", 3.0, None, "c", at(1)), (" ", 9.0, at(5), "c", at(1))]
    rows = spark.createDataFrame(quotes + quotes, "currency string, rate_to_usd double, date timestamp_ntz, source string, quoted_at timestamp_ntz")
    got = {r.order_id: (r.booked_usd_amount, r.restated_usd_amount, r.rate_source) for r in restated_orders(orders, rows).collect()}
    assert got == {1: (15.0, 20.0, "b"), 2: (10.0, 20.0, "b"), 3: (20.0, 20.0, "b"), 4: (30.0, 30.0, "c"), 5: (10.0, 10.0, None)}


def day_orders(spark, rows):
    """Orders of 10.0; those with a rate of their own are worth 99.0."""
    schema = "order_id long, order_date timestamp_ntz, currency string, converted boolean"
    return spark.createDataFrame(rows, schema).selectExpr("*", "10.0D AS total_amount", "if(converted, 99.0D, 10.0D) AS usd_amount")


def quoted(spark, rows):
    return spark.createDataFrame(rows, "currency string, rate_to_usd double, date timestamp_ntz")


def test_gaps_of_any_length_take_the_last_quote(spark):
    # 5 January 2024 is a Friday.
    quotes = [("EUR", 2.0, at(5)), ("EUR", 1.0, at(5)), ("EUR", 3.0, at(9)), ("EUR", float("nan"), at(10)), ("EUR", None, at(11)), ("EUR", 4.0, at(30)), ("EUR", 9.0, None), (" ", 9.0, at(1)), (None, 9.0, at(1)), ("GBP", 5.0, at(3))]
    orders = [
        (1, at(4, 23), "EUR", False), (2, at(5, 8), "EUR", False), (3, at(7), "EUR", False), (4, at(8), "EUR", False), (5, at(9), "EUR", False),
        (6, at(29, 23), "EUR", False), (7, at(30), "EUR", False), (8, dt.datetime(2031, 5, 1), "EUR", False), (9, at(7), "EUR", True), (10, None, "EUR", False),
        (11, at(7), None, False), (12, at(7), " ", False), (13, at(7), "eur", False), (14, at(2), "GBP", False), (15, at(3), "GBP", False), (15, at(3), "GBP", False),
    ]
    got = sorted((r.order_id, r.rate_day and r.rate_day.day, r.filled_usd_amount) for r in fill_forward(day_orders(spark, orders), quoted(spark, quotes)).collect())
    kept = [(i, None, 10.0) for i in (1, 10, 11, 12, 13, 14)] + [(9, None, 99.0)]
    carried = [(2, 5, 20.0), (3, 5, 20.0), (4, 5, 20.0), (5, 9, 30.0), (6, 9, 30.0), (7, 30, 40.0), (8, 30, 40.0), (15, 3, 50.0), (15, 3, 50.0)]
    assert got == sorted(kept + carried, key=lambda r: r[0])


def test_orders_are_compared_with_the_quotes_of_their_week_only(spark):
    filled = fill_forward(day_orders(spark, [(1, at(5), "EUR", False)]), quoted(spark, [("EUR", 2.0, at(4)), ("EUR", 3.0, at(8))]))
    joins = [line for line in filled._jdf.queryExecution().executedPlan().toString().splitlines() if "HashJoin" in line]
    assert any("_week" in line.split("], [")[1].split("]")[0] for line in joins)


def bridge_of(spark, orders):
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long")
    rates = spark.createDataFrame([("GBP", 2.0, "2024-01-05")], "currency string, rate_to_usd double, date string")
    schema = "order_id long, customer_id long, total_amount double, currency string, status string, ingested_at timestamp_ntz"
    rows = spark.createDataFrame(orders, schema).selectExpr("*", "'2024-01-05' AS order_date")
    return {r.category: (r.fact_rows, r.usd_total) for r in history.revenue_bridge(customers, rows, rates).collect()}


def test_bridge_tells_repeats_by_order_and_unknown_rows_by_customer(spark):
    orders = [
        (10, 1, 100.0, "USD", "NEW", at(1)), (10, 2, 50.0, "GBP", "NEW", at(2)),  # another customer in the latest version
        (11, 1, 20.0, "USD", "NEW", at(1)), (11, 9, 30.0, "USD", "NEW", at(2)),  # an unknown one
        (12, 1, 7.0, "USD", "NEW", at(1)), (12, 1, float("inf"), "USD", "NEW", at(2)),
        (13, 2, 3.0, "EUR", None, at(1)), (13, 2, 3.0, "EUR", None, at(1)),
        (14, None, 4.0, "USD", "NEW", at(1)), (None, 1, 5.0, "USD", " refunded ", at(1)), (None, 1, 5.0, "USD", " refunded ", at(1)), (15, 1, -1.0, "USD", "NEW", at(1)),
    ]
    assert bridge_of(spark, orders) == {
        "unknown_customer": (2, 34.0), "repeated": (4, 130.0), "cancelled": (2, 10.0), "face_value": (1, 3.0), "net": (2, float("inf")),
    }
    assert bridge_of(spark, []) == dict.fromkeys(history.CATEGORIES, (0, 0.0))


def test_bridge_looks_up_customers_for_sums_only(spark, monkeypatch):
    met = []
    join = history.lookup_join
    monkeypatch.setattr(history, "lookup_join", lambda rows, *args, **kwargs: met.append(rows) or join(rows, *args, **kwargs))
    bridge_of(spark, [(i, 1, 1.0, "USD", "NEW", at(1)) for i in range(50)])
    assert met[0].count() == 2


def test_chains_of_merges_end_and_loops_do_not(spark):
    chain = [(i, i + 1) for i in range(300)]
    loop = [(1000, 1001), (1001, 1002), (1002, 1001)]
    merges = spark.createDataFrame(chain + loop + [(2000, 300)], "customer_id long, merged_into long")
    assert {tuple(r) for r in final_accounts(merges).collect()} == {(i, 300) for i in [*range(300), 2000]}
    assert final_accounts(merges.filter("customer_id >= 1000 and customer_id < 2000")).isEmpty()
    assert final_accounts(merges.limit(0)).isEmpty()


def test_a_repeated_run_adds_no_entry(spark, data_root, scratch):
    sources = Sources(spark, os.path.join(data_root, "odd"))
    targets = {name: f"{scratch}/{name}" for name in ("dim_customers", "fct_orders")}
    for run_no in (1, 1, 2):
        log = run_log.logged_etl_job(spark, sources, targets, f"{scratch}/staging", f"{scratch}/log", run_no)
    first, second = (rows_of(log.filter(log.run_no == n).drop("run_no")) for n in (1, 2))
    assert first == second == rows_of(stage_row_counts(sources.customers(), sources.orders(), sources.rates()))
