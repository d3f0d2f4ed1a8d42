"""Skew-aware joins give the same rows on every path; plans stay JVM-side and pruned."""

from __future__ import annotations

import pytest

from compare import spark_rows
from orderlake.jobs import reports as R
from orderlake.operators.joins import dimension_join
from orderlake.sources import tables as T


@pytest.mark.parametrize("how,null_safe", [("left", True), ("left", False), ("inner", False), ("inner", True)])
def test_shuffled_join_matches_broadcast(spark, odd, how, null_safe):
    lines = T.order_lines(spark, odd).select("order_id", "product_id", "qty")
    products = T.products(spark, odd).select("product_id", "category", "source_line")
    plain = spark_rows(dimension_join(lines, products, "product_id", how, null_safe))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert spark_rows(dimension_join(lines, products, "product_id", how, null_safe)) == plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [R.enrich_orders_job, R.daily_revenue_job, R.product_performance_job,
                                 R.cohort_retention_job, R.daily_summary_job, R.stock_alerts_job])
def test_no_python_in_report_plans(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_date_window_reaches_the_scan(spark, small):
    df = R.filter_date_window_job(spark, small, "2024-03-01", "2024-03-31")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_small_dimensions_are_broadcast_and_columns_pruned(spark, small):
    plan = plan_of(R.enrich_orders_job(spark, small))
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.split("\n") if "products.parquet" in line][0]
    assert "price" not in scan.split("ReadSchema:")[1]


def test_results_do_not_depend_on_partition_count(spark, small):
    first = spark_rows(R.daily_summary_job(spark, small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert spark_rows(R.daily_summary_job(spark, small)) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
