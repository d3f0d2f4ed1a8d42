"""Reports on small made-up tables that exercise ties, orphans, duplicates and nulls."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlake.plans import daily, reports
from orderlake.sources import tables as T

ORDERS = (
    "order_id long, order_date timestamp_ntz, user_id long, product_id long, qty long, unit_price double, "
    "order_status string, order_total double, source_file string"
)
PRODUCTS = "product_id long, product_name string, category string, price double, source_line long"
INVENTORY = "product_id long, warehouse_id string, stock_on_hand long, last_restock_date timestamp_ntz, source_line long"


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def frames(spark, orders, products, inventory):
    return (
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(products, PRODUCTS),
        spark.createDataFrame(inventory, INVENTORY),
    )


def test_daily_revenue_keeps_ties_and_counts_unknown_products_in_total(spark):
    o, p, _ = frames(
        spark,
        [
            (1, ts(1, 9), 1, 1, 1, 10.0, "completed", None, "orders_20240101.csv"),
            (2, ts(1, 10), 2, 2, 2, 5.0, "completed", None, "orders_20240101.csv"),
            (3, ts(1, 11), 3, 9, 1, 7.0, "completed", None, "orders_20240101.csv"),
            (4, ts(1, 11), 3, 1, 1, 100.0, "completed ", None, "orders_20240101.csv"),
        ],
        [(1, "Mug", "A", 10.0, 2), (2, "Lamp", "B", 5.0, 3)],
        [],
    )
    got = sorted((r.top_category, r.top_category_revenue, r.total_daily_revenue)
                 for r in reports.daily_revenue(o, p).collect())
    assert got == [("A", 10.0, 27.0), ("B", 10.0, 27.0)]
    top = reports.top_category_per_day(o, p).collect()
    assert [(r.top_category, r.revenue) for r in top] == [("A", 10.0)]


def test_product_listed_twice_counts_twice(spark):
    o, p, _ = frames(
        spark,
        [(1, ts(1), 1, 1, 3, 2.0, "completed", None, "orders_20240101.csv"),
         (2, ts(1), 1, 1, 1, 2.0, "cancelled", None, "orders_20240101.csv")],
        [(1, "Mug", "A", 2.0, 2), (1, "Mug", "A", 2.0, 5)],
        [],
    )
    (row,) = reports.product_performance(o, p).collect()
    assert (row.total_units_sold, row.total_revenue, row.return_rate) == (8, 16.0, 0.5)
    (done,) = reports.product_performance(o, p, completed_only=True).collect()
    assert (done.total_units_sold, done.return_rate) == (6, 0.0)


def test_half_way_return_rate(spark):
    rows = [(i, ts(1), 1, 1, 1, 1.0, "cancelled" if i == 0 else "completed", None, "orders_20240101.csv")
            for i in range(8)]
    o, p, _ = frames(spark, rows, [(1, "Mug", "A", 1.0, 2)], [])
    assert reports.product_performance(o, p).collect()[0].return_rate == 0.13


def test_stock_thresholds(spark):
    _, p, i = frames(
        spark, [], [(k, f"P{k}", "A", 1.0, k) for k in range(1, 8)],
        [(1, "W1", 10, None, 1), (2, "W1", 11, None, 2), (3, "W1", 50, None, 3), (4, "W1", 51, None, 4),
         (5, "W1", 100, None, 5), (6, "W1", 101, None, 6), (7, "W1", None, None, 7), (8, "W1", 1, None, 8)],
    )
    alerts = reports.stock_alerts(i, p).collect()
    assert [(r.stock_on_hand, r.stock_status) for r in alerts] == [
        (10, "Critical"), (11, "Low"), (50, "Low"), (51, "Warning"), (100, "Warning")]
    assert [r.stock_on_hand for r in reports.low_stock(i, p).collect()] == [10, 11, 50, 51]


def test_cohort_gap_month(spark):
    rows = [
        (1, dt.datetime(2024, 1, 5), 1, 1, 1, 1.0, "completed", None, "orders_20240105.csv"),
        (2, dt.datetime(2024, 1, 6), 2, 1, 1, 1.0, "pending", None, "orders_20240106.csv"),
        (3, dt.datetime(2024, 1, 7), 3, 1, 1, 1.0, "completed", None, "orders_20240107.csv"),
        (4, dt.datetime(2024, 3, 1), 1, 1, 1, 1.0, "completed", None, "orders_20240301.csv"),
        (5, dt.datetime(2024, 3, 2), None, 1, 1, 1.0, "completed", None, "orders_20240302.csv"),
    ]
    o = spark.createDataFrame(rows, ORDERS)
    got = [(r.cohort_month, r.order_month, r.user_count, r.cohort_size, r.retention_rate)
           for r in reports.cohort_retention(o).collect()]
    assert got == [("2024-01", "2024-01", 3, 3, 1.0), ("2024-01", "2024-03", 1, 3, 0.33)]
    approx = [(r.cohort_month, r.order_month, r.user_count) for r in reports.approx_cohort_retention(o).collect()]
    assert approx == [("2024-01", "2024-01", 3), ("2024-01", "2024-03", 1)]
    done = reports.cohort_retention(o, completed_only=True).collect()
    assert [(r.order_month, r.cohort_size) for r in done] == [("2024-01", 2), ("2024-03", 2)]


def test_daily_summary_fans_out_and_breaks_ties_by_name(spark):
    o, p, i = frames(
        spark,
        [
            (1, ts(1), 1, 1, 1, 10.0, "completed", None, "orders_20240102.csv"),
            (2, ts(1), 1, 2, 1, 20.0, "completed", None, "orders_20240102.csv"),
            (3, ts(1), 1, 9, 1, 7.0, "completed", None, "orders_20240102.csv"),
            (4, ts(1), 1, 1, 1, 1.0, "pending", None, "orders_20240103.csv"),
        ],
        [(1, "Mug", "b", 10.0, 2), (2, "Lamp", "B", 20.0, 3)],
        [(1, "W1", 5, None, 2), (1, "W2", 6, None, 3)],
    )
    (row,) = daily.daily_summary(o, p, i).collect()
    assert row.date == "2024-01-02" and row.total_orders == 4
    assert row.total_revenue == 47.0
    assert row.category_breakdown == {"B": 20.0, "b": 20.0}
    assert row.top_category == "B"
    (fan,) = daily.join_fanout(o, p, i).collect()
    assert (fan.completed_lines, fan.stored_rows) == (3, 4)
    assert daily.day_tables(o, p, i).count() == 4
    empty = {r.run_date: r.reason for r in daily.skip_empty_days(o).collect()}
    assert empty == {dt.date(2024, 1, 3): "no completed orders"}


def test_approximate_cohorts_stay_close_to_exact(spark, odd):
    from orderlake.sources import tables as T

    lines = T.order_lines(spark, odd)
    exact = {(r.cohort_month, r.order_month): r for r in reports.cohort_retention(lines).collect()}
    approx = {(r.cohort_month, r.order_month): r for r in reports.approx_cohort_retention(lines).collect()}
    assert set(exact) == set(approx)
    close = sum(
        abs(approx[k].user_count - e.user_count) <= 0.02 * e.user_count
        and abs(approx[k].cohort_size - e.cohort_size) <= 0.02 * e.cohort_size
        for k, e in exact.items()
    )
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k].retention_rate - e.retention_rate) <= 0.05 for k, e in exact.items())
    assert all(r.user_count >= 1 and r.cohort_size >= 1 for r in approx.values())


@pytest.mark.parametrize("report", [daily.day_tables, daily.daily_summary, daily.load_metrics])
def test_file_names_are_parsed_per_file_and_not_per_line(spark, small, report):
    plan = report(*(getattr(T, name)(spark, small) for name in ("order_lines", "products", "inventory")))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate [source_file"):]
    assert "regexp_extract" in plan and "regexp_extract" not in below
