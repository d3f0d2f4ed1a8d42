"""Ready-to-run report jobs over a tables folder.

Each function takes ``(spark, tables_dir)``, reads ``order_lines``,
``products`` and ``inventory`` from that folder and returns the report as a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.dedupe import keep_first
from orderlake.operators.rows import filter_completed, filter_date_window, order_columns, with_order_total
from orderlake.plans import audits, buyers, daily, enrich, forecast, purchasing, reports, sales
from orderlake.session import stored
from orderlake.sources import tables as T


def _olp(spark: SparkSession, d: str):
    return T.order_lines(spark, d), T.products(spark, d), T.inventory(spark, d)


# ---- enrichment and lookups


def enrich_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed lines with totals, first product row and first stock row."""
    return enrich.enrich_orders(*_olp(spark, tables_dir))


def order_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched lines in the canonical column order, extras last."""
    return order_columns(enrich.enrich_orders(*_olp(spark, tables_dir)))


def lookup_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with name and category of its product's first catalogue row."""
    lines = T.order_lines(spark, tables_dir).select("order_id", "source_file", "product_id")
    return enrich.lookup_product(lines, T.products(spark, tables_dir))


def lookup_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with warehouse and stock of its product's first stock row."""
    lines = T.order_lines(spark, tables_dir).select("order_id", "source_file", "product_id")
    out = enrich.lookup_stock(lines, T.inventory(spark, tables_dir), columns=["warehouse_id", "stock_on_hand"])
    return out.select("order_id", "source_file", "product_id", "warehouse_id", "stock_on_hand")


def keep_first_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per product id: the earliest export line."""
    return keep_first(T.products(spark, tables_dir), "product_id", "source_line")


def keep_first_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stock row per product id: the earliest export line, whatever its warehouse."""
    return keep_first(T.inventory(spark, tables_dir), "product_id", "source_line")


def filter_completed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed order lines, unchanged."""
    return filter_completed(T.order_lines(spark, tables_dir))


def filter_date_window_job(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Order lines placed inside an optional inclusive day window."""
    return filter_date_window(T.order_lines(spark, tables_dir), start_date, end_date)


def order_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its total recomputed from quantity and unit price."""
    return with_order_total(T.order_lines(spark, tables_dir))


def coerce_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported totals read leniently (missing becomes 0.0)."""
    return audits.totals_or_zero(T.order_lines(spark, tables_dir))


# ---- SQL-style reports


def daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top category or categories per day with the day's total."""
    return reports.daily_revenue(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def revenue_by_day_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per day and category."""
    return reports.revenue_by_day_category(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def revenue_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per day, known product or not."""
    return reports.revenue_by_day(T.order_lines(spark, tables_dir))


def category_rank_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by revenue within each day."""
    return reports.category_rank_by_day(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def top_category_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One top category per day, ties broken by name."""
    return reports.top_category_per_day(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def product_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and cancellation share per product over every status."""
    return reports.product_performance(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def product_performance_completed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product performance over completed lines only."""
    return reports.product_performance(T.order_lines(spark, tables_dir), T.products(spark, tables_dir), True)


def low_stock_job(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Stock rows under the threshold, lowest first."""
    return reports.low_stock(T.inventory(spark, tables_dir), T.products(spark, tables_dir), threshold)


def stock_alerts_job(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Stock rows at or under the threshold with their alert tier."""
    return reports.stock_alerts(T.inventory(spark, tables_dir), T.products(spark, tables_dir), threshold)


def stock_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock row with its tier."""
    return reports.stock_with_tier(T.inventory(spark, tables_dir))


def warehouse_stock_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows and units per warehouse and alert tier."""
    return reports.warehouse_stock_tiers(T.inventory(spark, tables_dir))


def monthly_category_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per month and category with the month-over-month change."""
    return reports.monthly_category_revenue(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention over every status."""
    return reports.cohort_retention(T.order_lines(spark, tables_dir))


def cohort_retention_completed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention over completed lines."""
    return reports.cohort_retention(T.order_lines(spark, tables_dir), completed_only=True)


def approx_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention with approximate distinct counts."""
    return reports.approx_cohort_retention(T.order_lines(spark, tables_dir))


def user_first_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's first order month."""
    return reports.user_first_month(T.order_lines(spark, tables_dir))


def cohort_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per cohort and month."""
    return reports.cohort_active_users(T.order_lines(spark, tables_dir))


def cohort_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per first-order month."""
    return reports.cohort_sizes(T.order_lines(spark, tables_dir))


# ---- daily pipeline figures


def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per file date with orders."""
    return daily.daily_summary(*_olp(spark, tables_dir))


def run_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day completion digest with the stock alert count."""
    return daily.run_digest(*_olp(spark, tables_dir))


def join_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed lines and stored rows per file date."""
    return daily.join_fanout(*_olp(spark, tables_dir))


def load_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: file lines, completed lines, stored rows, has_orders."""
    return daily.load_metrics(*_olp(spark, tables_dir))


def skip_empty_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without completed lines, and why."""
    return daily.skip_empty_days(T.order_lines(spark, tables_dir))


# ---- audits


def late_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per file date and arrival delay."""
    return audits.late_line_report(T.order_lines(spark, tables_dir))


def stale_total_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale, missing and uncomputable exported totals per file date."""
    return audits.stale_total_audit(T.order_lines(spark, tables_dir))


def unknown_product_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with null or unknown products per month."""
    return audits.unknown_product_lines(T.order_lines(spark, tables_dir), T.products(spark, tables_dir))


def status_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of raw status texts."""
    return audits.status_values(T.order_lines(spark, tables_dir))


def check_many_to_one_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids repeated in the catalogue or the stock table."""
    return audits.check_many_to_one(T.products(spark, tables_dir), T.inventory(spark, tables_dir))




# ---- sales figures for planning


def late_revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part of each day's completed revenue that arrived in a later day's file."""
    return sales.late_revenue_share(T.order_lines(spark, tables_dir))


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed revenue, orders, average order value, buyers and new buyers."""
    return sales.daily_sales(T.order_lines(spark, tables_dir))


def stock_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each product's stock lasts at its recent rate of sale."""
    lines, products, inventory = _olp(spark, tables_dir)
    return sales.stock_cover(lines, inventory, products)


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products most often bought in the same order, per product."""
    return sales.bought_together(T.order_lines(spark, tables_dir))


def buyer_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    return buyers.buyer_scores(T.order_lines(spark, tables_dir))


def reconcile_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the daily summary and the revenue report differ, day by day."""
    lines, products, inventory = _olp(spark, tables_dir)
    return audits.reconcile_revenue(lines, products, inventory)


def demand_forecast_job(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Units each product is expected to sell in the coming ``days`` days, with a test on the latest ones."""
    return forecast.demand_forecast(T.order_lines(spark, tables_dir), days)


def group_product_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each product name over all branch shops; a warning names the files with bad values."""
    exports = T.shop_exports(spark, tables_dir)
    sales_by_file = stored(purchasing.product_sales_by_file(exports), "sales-by-file")
    purchasing.warn_of_bad_files(sales_by_file)
    return purchasing.group_product_sales(exports, sales_by_file)
