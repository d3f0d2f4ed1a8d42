"""The shop's SQL-style reports, as DataFrame plans.

Money is summed exactly (see ``orderlake.functions.money``).  Reports that
join order lines to the catalogue first aggregate the lines per product (and
day), then join the much smaller aggregate: a product holding a large share
of the lines becomes one row per day before any shuffle or join.  Catalogue
rows are never deduplicated here: a product listed twice counts twice, as in
an SQL join, and a null ``product_id`` never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (
    day_of,
    exact_amount,
    is_cancelled,
    is_completed,
    month_key,
    ratio_half_up_2,
    stock_tier,
)
from orderlake.functions.money import MONEY_SUM_TYPE
from orderlake.operators.joins import dimension_join
from orderlake.plans.cohort_sketches import monthly_buyers, retention_from_sketches
from orderlake.session import stored

# ---------------------------------------------------------------- revenue


def _completed_amounts(orders: DataFrame) -> DataFrame:
    """(order_day, product_id, amount) of completed lines; amount is exact."""
    return orders.where(is_completed("order_status")).select(
        day_of("order_date").alias("order_day"),
        "product_id",
        exact_amount("qty", "unit_price").alias("amount"),
    )


def revenue_by_day_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per day and category (inner join to every catalogue row).

    Columns: order_day, category, revenue.  Revenue is null when every amount
    of the group is null.  A null category is a group of its own.
    """
    per_product = (
        _completed_amounts(orders)
        .where(F.col("product_id").isNotNull())
        .groupBy("order_day", "product_id")
        .agg(F.sum("amount").alias("amount"))
    )
    joined = dimension_join(per_product, products.select("product_id", "category"), "product_id", "inner", False)
    return joined.groupBy("order_day", "category").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).cast("double").alias("revenue")
    )


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Total completed revenue per day over all completed lines (no product join)."""
    return (
        _completed_amounts(orders)
        .groupBy("order_day")
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).cast("double").alias("total"))
    )


def category_rank_by_day(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every day's categories ranked by revenue; ties share a rank, nulls last."""
    w = Window.partitionBy("order_day").orderBy(F.desc_nulls_last("revenue"))
    return revenue_by_day_category(orders, products).withColumn("rnk", F.rank().over(w).cast("long"))


def daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Top category or categories per day, their revenue and the day's total.

    Unknown products count in the day's total, and a product listed twice counts
    once in it.  Lines without a date have no total.  The lines are read once:
    each product's amount of a day goes to its categories and to the whole day.
    Sorted by day (nulls first), then category.
    """
    per_product = _completed_amounts(orders).groupBy("order_day", "product_id").agg(F.sum("amount").alias("amount"))
    entry = F.struct(F.lit(True).alias("in_catalogue"), F.col("category"))
    listed = products.groupBy("product_id").agg(F.collect_list(entry).alias("groups"))
    whole_day = F.array(F.struct(F.lit(False).alias("in_catalogue"), F.lit(None).cast("string").alias("category")))
    sums = (
        dimension_join(per_product, listed, "product_id", "left", False)
        .select("order_day", "amount", F.explode(F.coalesce(F.concat("groups", whole_day), whole_day)).alias("group"))
        .groupBy("order_day", "group.in_catalogue", "group.category")
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).cast("double").alias("revenue"))
    )
    total = F.max(F.when(~F.col("in_catalogue"), F.col("revenue"))).over(Window.partitionBy("order_day"))
    place = F.rank().over(Window.partitionBy("order_day", "in_catalogue").orderBy(F.desc_nulls_last("revenue")))
    return (
        sums.withColumn("total", total).withColumn("place", place)
        .where(F.col("in_catalogue") & (F.col("place") == 1))
        .select(
            "order_day",
            F.col("category").alias("top_category"),
            F.col("revenue").alias("top_category_revenue"),
            F.when(F.col("order_day").isNotNull(), F.col("total")).alias("total_daily_revenue"),
        )
        .orderBy(F.asc_nulls_first("order_day"), F.asc_nulls_first("top_category"))
    )


def top_category_per_day(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One category per day: the highest revenue, ties to the code-point-first name."""
    by_cat = revenue_by_day_category(orders, products).where(F.col("category").isNotNull())
    w = Window.partitionBy("order_day").orderBy(F.desc_nulls_last("revenue"), F.asc("category"))
    return (
        by_cat.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select("order_day", F.col("category").alias("top_category"), "revenue")
    )


# ---------------------------------------------------------------- products


def product_performance(orders: DataFrame, products: DataFrame, completed_only: bool = False) -> DataFrame:
    """Units, revenue and cancellation share per catalogue product row that sold.

    Groups are (product_id, product_name, category) of the catalogue.  All
    statuses count unless ``completed_only``.  Sorted by revenue, highest first.
    """
    lines = orders.where(is_completed("order_status")) if completed_only else orders
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("qty").alias("units"),
            F.sum(exact_amount("qty", "unit_price")).alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_cancelled("order_status")).alias("cancelled"),
        )
    )
    catalogue = products.select("product_id", "product_name", "category")
    joined = dimension_join(per_product, catalogue, "product_id", "inner", False)
    out = joined.groupBy("product_id", "product_name", "category").agg(
        F.sum("units").cast("long").alias("total_units_sold"),
        F.sum("amount").cast(MONEY_SUM_TYPE).cast("double").alias("total_revenue"),
        ratio_half_up_2(F.sum("cancelled"), F.sum("lines")).alias("return_rate"),
    )
    return out.orderBy(
        F.desc_nulls_last("total_revenue"),
        F.asc_nulls_first("product_id"),
        F.asc_nulls_first("product_name"),
        F.asc_nulls_first("category"),
    )


# ---------------------------------------------------------------- stock


def stock_with_tier(inventory: DataFrame) -> DataFrame:
    """Every stock row with its alert tier (Critical, Low, Warning, Normal)."""
    return inventory.select(
        "product_id", "source_line", "warehouse_id", "stock_on_hand", stock_tier("stock_on_hand").alias("stock_status")
    )


def low_stock(inventory: DataFrame, products: DataFrame, threshold: int = 100) -> DataFrame:
    """Stock rows strictly under ``threshold`` with product name and category.

    Each row pairs with every catalogue row of its product; rows without a
    product drop.  Sorted by stock, lowest first.
    """
    low = inventory.where(F.col("stock_on_hand") < threshold).select("product_id", "stock_on_hand", "source_line")
    joined = dimension_join(low, products.select("product_id", "product_name", "category"), "product_id", "inner", False)
    return joined.orderBy("stock_on_hand", "product_id", "source_line").select(
        "product_id", "product_name", "category", "stock_on_hand"
    )


def stock_alerts(inventory: DataFrame, products: DataFrame, threshold: int = 100) -> DataFrame:
    """Stock rows at or under ``threshold`` with warehouse and alert tier.

    Sorted by stock, lowest first.
    """
    low = inventory.where(F.col("stock_on_hand") <= threshold)
    cols = ["product_id", "warehouse_id", "stock_on_hand"]
    order_cols = cols + (["source_line"] if "source_line" in inventory.columns else [])
    joined = dimension_join(
        low.select(*order_cols), products.select("product_id", "product_name", "category"), "product_id", "inner", False
    )
    return joined.orderBy(*[F.asc_nulls_first(c) for c in ["stock_on_hand", "product_id", *order_cols[3:]]]).select(
        "product_id",
        "product_name",
        "category",
        "warehouse_id",
        "stock_on_hand",
        stock_tier("stock_on_hand").alias("stock_status"),
    )


def warehouse_stock_tiers(inventory: DataFrame) -> DataFrame:
    """Per warehouse and alert tier: stock rows and units on hand.

    Sizes the restocking work of each warehouse; null stock counts as a
    Normal row with no units.
    """
    return inventory.groupBy("warehouse_id", stock_tier("stock_on_hand").alias("stock_status")).agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum("stock_on_hand").cast("long").alias("units")
    )


def monthly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per order month and category, with the previous month's.

    Lines pair with every catalogue row of their product, as in the daily
    report.  ``previous_revenue`` is the category's revenue in the calendar
    month before (null when it had none); ``change`` is the difference.  The
    window runs per category over its months, a group bounded by the history.
    """
    per_product = (
        _completed_amounts(orders)
        .where(F.col("product_id").isNotNull())
        .groupBy(F.trunc("order_day", "month").alias("month_start"), "product_id")
        .agg(F.sum("amount").alias("amount"))
    )
    joined = dimension_join(per_product, products.select("product_id", "category"), "product_id", "inner", False)
    monthly = joined.groupBy("month_start", "category").agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"))
    w = Window.partitionBy("category").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_rev = F.lag("revenue").over(w)
    with_prev = monthly.select(
        "month_start",
        "category",
        "revenue",
        F.when(prev_month == F.add_months("month_start", -1), prev_rev).alias("previous"),
    )
    return with_prev.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "category",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("previous").cast("double").alias("previous_revenue"),
        (F.col("revenue") - F.col("previous")).cast("double").alias("change"),
    )


# ---------------------------------------------------------------- cohorts


def _user_activity(orders: DataFrame) -> DataFrame:
    """One row per user: cohort month, the set of active months, any undated line.

    A single shuffle keyed by user; the month sets are bounded by the length
    of the history and are combined map-side, so a very active user costs one
    small set per task.
    """
    # Months as yyyyMM integers: cheap to compute per line, formatted at the end.
    m = F.year("order_date") * 100 + F.month("order_date")
    lines = orders.where(F.col("user_id").isNotNull()).select("user_id", m.alias("m"))
    return lines.groupBy("user_id").agg(
        F.min("m").alias("cohort_month"),
        F.collect_set("m").alias("months"),
        F.max(F.col("m").isNull()).alias("undated"),
    )


def _month_text(m):
    """``yyyy-MM`` from a yyyyMM integer (null stays null)."""
    return F.format_string("%04d-%02d", F.floor(m / 100).cast("int"), F.pmod(m, F.lit(100)).cast("int"))


def user_first_month(orders: DataFrame) -> DataFrame:
    """Each buyer's first order month (``yyyy-MM``), over lines of every status."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(month_key(F.min("order_date")).alias("cohort_month"))
    )


def cohort_sizes(orders: DataFrame) -> DataFrame:
    """Number of users per first-order month."""
    return user_first_month(orders).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def _active_rows(activity: DataFrame) -> DataFrame:
    """(user_id, cohort_month, order_month): one row per user and active month.

    Lines without a date form an order month of null, as a SQL group would.
    """
    months = F.when(
        F.col("undated"), F.concat(F.col("months"), F.array(F.lit(None).cast("int")))
    ).otherwise(F.col("months"))
    return activity.select("user_id", "cohort_month", F.explode(months).alias("order_month"))


def cohort_active_users(orders: DataFrame) -> DataFrame:
    """Exact distinct active users per cohort month and order month."""
    counts = (
        _active_rows(_user_activity(orders))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )
    return counts.select(
        F.when(F.col("cohort_month").isNotNull(), _month_text(F.col("cohort_month"))).alias("cohort_month"),
        F.when(F.col("order_month").isNotNull(), _month_text(F.col("order_month"))).alias("order_month"),
        "user_count",
    )


def _retention(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    # Cohort sizes are one row per month: a tiny side, joined by broadcast.
    out = counts.join(F.broadcast(sizes), "cohort_month", "inner").select(
        F.when(F.col("cohort_month").isNotNull(), _month_text(F.col("cohort_month"))).alias("cohort_month"),
        F.when(F.col("order_month").isNotNull(), _month_text(F.col("order_month"))).alias("order_month"),
        F.col("user_count").cast("long").alias("user_count"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        ratio_half_up_2("user_count", "cohort_size").alias("retention_rate"),
    )
    return out.orderBy(F.asc_nulls_first("cohort_month"), F.asc_nulls_first("order_month"))


def cohort_retention(orders: DataFrame, completed_only: bool = False) -> DataFrame:
    """Share of each first-month cohort active in each month, exactly.

    Every user is active in their own cohort month, so a cohort's size is its
    user count in that month: the sizes come from the same counts, with no
    second pass over the lines.  Users without any dated line have no cohort
    and drop out.  Sorted by cohort month, then order month.
    """
    lines = orders.where(is_completed("order_status")) if completed_only else orders
    counts = (
        _active_rows(_user_activity(lines))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )
    sizes = counts.where(F.col("order_month") == F.col("cohort_month")).select(
        "cohort_month", F.col("user_count").alias("cohort_size")
    )
    return _retention(counts, sizes)


def approx_cohort_retention(orders: DataFrame) -> DataFrame:
    """Cohort retention from one sketch of buyers per month, without a shuffle of buyers.

    :mod:`orderlake.plans.cohort_sketches` keeps these sketches up to date.
    """
    return retention_from_sketches(stored(monthly_buyers(orders), "monthly-buyers"))


__all__ = [
    "approx_cohort_retention",
    "category_rank_by_day",
    "cohort_active_users",
    "cohort_retention",
    "cohort_sizes",
    "daily_revenue",
    "low_stock",
    "monthly_category_revenue",
    "product_performance",
    "revenue_by_day",
    "revenue_by_day_category",
    "stock_alerts",
    "stock_with_tier",
    "top_category_per_day",
    "user_first_month",
    "warehouse_stock_tiers",
]


# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables.  Money is summed as DECIMAL(38,6) and returned as
# DOUBLE; count ratios are rounded half up with integer arithmetic.
_AMOUNT = "CAST(o.qty AS DECIMAL(18,0)) * TRY_CAST(o.unit_price AS DECIMAL(18,6))"

REVENUE_BY_DAY_CATEGORY_SQL = f"""
SELECT CAST(o.order_date AS DATE) AS order_day, p.category,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS revenue
FROM order_lines o JOIN products p ON o.product_id = p.product_id
WHERE lower(o.order_status) = 'completed'
GROUP BY 1, 2
"""

REVENUE_BY_DAY_SQL = f"""
SELECT CAST(o.order_date AS DATE) AS order_day, CAST(sum({_AMOUNT}) AS DOUBLE) AS total
FROM order_lines o WHERE lower(o.order_status) = 'completed'
GROUP BY 1
"""

CATEGORY_RANK_BY_DAY_SQL = f"""
SELECT order_day, category, revenue,
       CAST(rank() OVER (PARTITION BY order_day ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS rnk
FROM ({REVENUE_BY_DAY_CATEGORY_SQL})
"""

DAILY_REVENUE_SQL = f"""
SELECT r.order_day, r.category AS top_category, r.revenue AS top_category_revenue,
       t.total AS total_daily_revenue
FROM ({CATEGORY_RANK_BY_DAY_SQL}) r LEFT JOIN ({REVENUE_BY_DAY_SQL}) t ON r.order_day = t.order_day
WHERE r.rnk = 1
ORDER BY r.order_day NULLS FIRST, r.category NULLS FIRST
"""

TOP_CATEGORY_PER_DAY_SQL = f"""
SELECT order_day, category AS top_category, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY revenue DESC NULLS LAST, category) AS rn
  FROM ({REVENUE_BY_DAY_CATEGORY_SQL}) WHERE category IS NOT NULL
) WHERE rn = 1
"""

_PRODUCT_PERFORMANCE = f"""
SELECT p.product_id, p.product_name, p.category,
       CAST(sum(o.qty) AS BIGINT) AS total_units_sold,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS total_revenue,
       ((200 * count(*) FILTER (WHERE lower(o.order_status) = 'cancelled') + count(*)) // (2 * count(*))) / 100
         AS return_rate
FROM order_lines o JOIN products p ON o.product_id = p.product_id
{{where}}
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC
"""

PRODUCT_PERFORMANCE_SQL = _PRODUCT_PERFORMANCE.format(where="")
PRODUCT_PERFORMANCE_COMPLETED_SQL = _PRODUCT_PERFORMANCE.format(where="WHERE lower(o.order_status) = 'completed'")

_TIER = """CASE WHEN i.stock_on_hand <= 10 THEN 'Critical' WHEN i.stock_on_hand <= 50 THEN 'Low'
            WHEN i.stock_on_hand <= 100 THEN 'Warning' ELSE 'Normal' END"""

STOCK_ALERTS_SQL = f"""
SELECT i.product_id, p.product_name, p.category, i.warehouse_id, i.stock_on_hand, {_TIER} AS stock_status
FROM inventory i JOIN products p ON i.product_id = p.product_id
WHERE i.stock_on_hand <= 100
ORDER BY i.stock_on_hand
"""

STOCK_TIER_SQL = f"""
SELECT i.product_id, i.source_line, i.warehouse_id, i.stock_on_hand, {_TIER} AS stock_status FROM inventory i
"""

USER_FIRST_MONTH_SQL = """
SELECT user_id, strftime(min(order_date), '%Y-%m') AS cohort_month
FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id
"""

COHORT_SIZES_SQL = f"""
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM ({USER_FIRST_MONTH_SQL}) GROUP BY 1
"""

_COHORT_COUNTS = """
WITH o AS (SELECT * FROM order_lines WHERE user_id IS NOT NULL {where}),
f AS (SELECT user_id, strftime(min(order_date), '%Y-%m') AS cohort_month FROM o GROUP BY user_id),
c AS (SELECT f.cohort_month, strftime(o.order_date, '%Y-%m') AS order_month,
             CAST(count(DISTINCT o.user_id) AS BIGINT) AS user_count
      FROM o JOIN f ON o.user_id = f.user_id GROUP BY 1, 2),
s AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM f GROUP BY 1)
"""

COHORT_ACTIVE_USERS_SQL = _COHORT_COUNTS.format(where="") + "SELECT cohort_month, order_month, user_count FROM c"

_RETENTION = """
SELECT c.cohort_month, c.order_month, c.user_count, s.cohort_size,
       ((200 * c.user_count + s.cohort_size) // (2 * s.cohort_size)) / 100 AS retention_rate
FROM c JOIN s ON c.cohort_month = s.cohort_month
ORDER BY c.cohort_month, c.order_month NULLS FIRST
"""

COHORT_RETENTION_SQL = _COHORT_COUNTS.format(where="") + _RETENTION
COHORT_RETENTION_COMPLETED_SQL = _COHORT_COUNTS.format(where="AND lower(order_status) = 'completed'") + _RETENTION

WAREHOUSE_STOCK_TIERS_SQL = f"""
SELECT i.warehouse_id, {_TIER} AS stock_status, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(sum(i.stock_on_hand) AS BIGINT) AS units
FROM inventory i GROUP BY 1, 2
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', CAST(o.order_date AS DATE)) AS month_start, p.category,
         sum({_AMOUNT}) AS revenue
  FROM order_lines o JOIN products p ON o.product_id = p.product_id
  WHERE lower(o.order_status) = 'completed'
  GROUP BY 1, 2
)
SELECT strftime(a.month_start, '%Y-%m') AS month, a.category, CAST(a.revenue AS DOUBLE) AS revenue,
       CAST(b.revenue AS DOUBLE) AS previous_revenue, CAST(a.revenue - b.revenue AS DOUBLE) AS change
FROM m a LEFT JOIN m b
  ON a.category IS NOT DISTINCT FROM b.category AND b.month_start = a.month_start - INTERVAL 1 MONTH
"""
