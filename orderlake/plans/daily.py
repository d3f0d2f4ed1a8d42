"""The daily pipeline's data products, keyed by file date.

The daily pipeline books each order line under the date in its export file's
name (``orders_YYYYMMDD.csv``), not under its order date.  A day's *day table*
holds that file's completed lines joined to every matching catalogue row and
every matching stock row, without deduplication (see
``orderlake.plans.enrich.fanout_enrich``).

Summaries, load metrics and fan-out counts do not need the day table's rows,
only their counts and sums.  They are computed from lines pre-aggregated per
(file date, product), weighted by how many catalogue and stock rows each
product has.  That gives exactly the day table's figures while shuffling one
row per day and product instead of one row per fanned-out line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_money, file_date, is_completed, order_total
from orderlake.functions.money import MONEY_SUM_TYPE
from orderlake.operators.joins import dimension_join
from orderlake.plans.enrich import fanout_enrich
from orderlake.plans.reports import stock_alerts
from orderlake.schemas import DAY_TABLE_COLUMNS


def with_run_date(order_lines: DataFrame, source: str = "source_file") -> DataFrame:
    """Add ``run_date``, the date in the line's export file name.

    The date leaves through a generator: Catalyst does not push later filters
    on it below an aggregate, where each line would parse its file's name again.
    """
    return order_lines.select("*", F.explode(F.array(file_date(source))).alias("run_date"))


def files_with_orders(order_lines: DataFrame) -> DataFrame:
    """(source_file, run_date) of each file that has a real date in its name and a completed line."""
    files = order_lines.where(is_completed("order_status")).select("source_file").distinct()
    return with_run_date(files).where(F.col("run_date").isNotNull())


def day_tables(
    order_lines: DataFrame, products: DataFrame, inventory: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Every file date's day table, with ``run_date`` first.

    Lines whose file name carries no real date belong to no day.  Lines take
    their date from ``files`` (default: :func:`files_with_orders`), so each name
    is parsed once.
    """
    files = files_with_orders(order_lines) if files is None else files
    rows = fanout_enrich(dimension_join(order_lines, files, "source_file", "inner"), products, inventory)
    return rows.select("run_date", *DAY_TABLE_COLUMNS)


def _day_product_totals(order_lines: DataFrame) -> DataFrame:
    """(run_date, product_id, lines, money) of completed lines, per file and product.

    Lines are first reduced per (source_file, product_id); the file date is
    read from each file name once per group instead of once per line.
    """
    per_file = (
        order_lines.where(is_completed("order_status"))
        .groupBy("source_file", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(exact_money(order_total("qty", "unit_price"))).alias("money"),
        )
    )
    dated = with_run_date(per_file).where(F.col("run_date").isNotNull())
    return dated.select("run_date", "product_id", "lines", "money")


def _weighted(per: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per (run_date, product row): the day-table rows and money it stands for.

    A line pairs with each catalogue row of its product (or one null row) and,
    within that, with each stock row (or one null row).
    """
    stock_rows = inventory.groupBy("product_id").agg(F.count(F.lit(1)).alias("stock_rows"))
    out = dimension_join(per, products.select("product_id", "category"), "product_id", "left", True)
    out = dimension_join(out, stock_rows, "product_id", "left", True)
    weight = F.coalesce(F.col("stock_rows"), F.lit(1))
    return out.select(
        "run_date",
        "product_id",
        "category",
        (F.col("lines") * weight).alias("rows"),
        (F.col("money") * weight.cast("decimal(20,0)")).cast(MONEY_SUM_TYPE).alias("money"),
        F.col("lines").alias("completed_lines"),
    )


def summarise_categories(by_cat: DataFrame, keys: list[str]) -> DataFrame:
    """Daily summary records from per-category figures.

    ``by_cat`` holds ``keys`` (ending with ``run_date``), ``category``,
    ``rows`` (day-table rows) and ``money`` (their exact total).  Output: the
    other keys, then date, total_orders, total_revenue, top_category and
    category_breakdown, for days with at least one row.
    """
    named = F.col("category").isNotNull()
    entry = F.struct(F.col("category").alias("key"), F.col("money").cast("double").alias("value"))
    per_day = by_cat.groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("total_orders"),
        F.sum("money").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.collect_list(F.when(named, entry)).alias("entries"),
        F.min_by(F.when(named, F.col("category")), F.when(named, F.struct(-F.col("money"), F.col("category")))).alias(
            "top_category"
        ),
    )
    return per_day.where(F.col("total_orders") > 0).select(
        *[k for k in keys if k != "run_date"],
        F.date_format("run_date", "yyyy-MM-dd").alias("date"),
        "total_orders",
        F.round(F.col("revenue"), 2).cast("double").alias("total_revenue"),
        "top_category",
        F.map_from_entries(F.array_sort("entries")).alias("category_breakdown"),
    )


def daily_summary(order_lines: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """One record per file date whose day table has rows.

    ``total_orders`` counts day-table rows; ``total_revenue`` sums their
    totals (a missing total counts as 0) to cents; ``category_breakdown`` maps
    each non-null category to its sum; ``top_category`` has the largest sum,
    ties to the code-point-first name, null when no row has a category.
    """
    weighted = _weighted(_day_product_totals(order_lines), products, inventory)
    by_cat = weighted.groupBy("run_date", "category").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("money"), F.lit(0).cast(MONEY_SUM_TYPE)).cast(MONEY_SUM_TYPE).alias("money"),
    )
    return summarise_categories(by_cat, ["run_date"])


def with_copies(counts: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``copies``: the day-table rows that one completed line of the row's product becomes."""
    for table, name in ((products, "product_rows"), (inventory, "stock_rows")):
        held = table.groupBy("product_id").agg(F.count(F.lit(1)).alias(name))
        counts = dimension_join(counts, held, "product_id", "left", True)
    copies = F.coalesce("product_rows", F.lit(1)) * F.coalesce("stock_rows", F.lit(1))
    return counts.withColumn("copies", copies).drop("product_rows", "stock_rows")


def join_fanout(order_lines: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per file date: completed lines and the day-table rows they become."""
    return with_copies(_day_product_totals(order_lines), products, inventory).groupBy("run_date").agg(
        F.sum("lines").cast("long").alias("completed_lines"),
        F.sum(F.col("lines") * F.col("copies")).cast("long").alias("stored_rows"),
    )


def _with_gaps(per_day: DataFrame) -> DataFrame:
    """``per_day`` (a row per ``run_date``) with a row of zeros for each day missing between two others.

    The window runs over one row per day, whatever the number of lines.
    """
    figures = [c for c in per_day.columns if c != "run_date"]
    spans = per_day.withColumn("following", F.lead("run_date").over(Window.orderBy("run_date")))
    days = spans.withColumn("day", F.explode(F.sequence("run_date", F.coalesce(F.date_sub("following", 1), "run_date"))))
    own = F.col("day") == F.col("run_date")
    return days.select(F.col("day").alias("run_date"), *(F.when(own, F.col(c)).otherwise(0).cast("long").alias(c) for c in figures))


def _file_counts(order_lines: DataFrame) -> DataFrame:
    """(run_date, lines, completed) per file date, counted per file first."""
    per_file = order_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_completed("order_status")).alias("completed")
    )
    dated = with_run_date(per_file).where(F.col("run_date").isNotNull())
    return dated.groupBy("run_date").agg(F.sum("lines").alias("lines"), F.sum("completed").alias("completed"))


def load_metrics(order_lines: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per calendar day between the first and last file date: lines, completed
    lines, stored day-table rows and whether the day has orders.

    The lines are read once and counted per file and product.
    """
    counts = order_lines.groupBy("source_file", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_completed("order_status")).alias("completed")
    )
    dated = with_run_date(counts).where(F.col("run_date").isNotNull())
    per_day = with_copies(dated, products, inventory).groupBy("run_date").agg(
        F.sum("lines").alias("file_lines"),
        F.sum("completed").alias("completed_lines"),
        F.sum(F.col("completed") * F.col("copies")).alias("stored_rows"),
    )
    return _with_gaps(per_day).withColumn("has_orders", F.col("stored_rows") > 0)


def skip_empty_days(order_lines: DataFrame) -> DataFrame:
    """Days between the first and last file date with no completed line, and why."""
    reason = F.when(F.col("lines") == 0, "no file").otherwise("no completed orders")
    return _with_gaps(_file_counts(order_lines)).where("completed = 0").select("run_date", reason.alias("reason"))


def run_digest(
    order_lines: DataFrame, products: DataFrame, inventory: DataFrame, threshold: int = 100
) -> DataFrame:
    """Per summarised day: date, orders, revenue, top category and alert count.

    Stock is one snapshot, so the alert count is one figure for every day; it
    is aggregated to a single row and joined by a constant key (a broadcast of
    one row, no pairing of large inputs).
    """
    summary = daily_summary(order_lines, products, inventory)
    alerts = stock_alerts(inventory, products, threshold).agg(F.count(F.lit(1)).alias("alerts"))
    alerts = alerts.withColumn("__k", F.lit(1))
    out = summary.withColumn("__k", F.lit(1)).join(F.broadcast(alerts), "__k", "left")
    return out.select("date", "total_orders", "total_revenue", "top_category", F.col("alerts").cast("long"))


# Reference SQL (DuckDB dialect): the day tables spelled out as joins, and the
# daily figures computed from them row by row.
_FILE_DATE = r"try_strptime(regexp_extract(regexp_replace(source_file, '\.[^.]*$', ''), '(\d{8})', 1), '%Y%m%d')::DATE"

DAY_TABLE_SQL = f"""
SELECT l.run_date, l.order_id, l.order_date, l.user_id, l.order_status, l.product_id, l.qty, l.unit_price,
       round_even(l.qty * l.unit_price * 100, 0) / 100 AS order_total,
       p.product_name, p.category, p.price, i.stock_on_hand
FROM (SELECT *, {_FILE_DATE} AS run_date FROM order_lines) l
LEFT JOIN products p ON l.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN inventory i ON l.product_id IS NOT DISTINCT FROM i.product_id
WHERE lower(l.order_status) = 'completed' AND l.run_date IS NOT NULL
"""

DAILY_SUMMARY_SQL = f"""
WITH d AS ({DAY_TABLE_SQL}),
c AS (SELECT run_date, category, count(*) AS n,
             coalesce(sum(TRY_CAST(order_total AS DECIMAL(38,6))), 0) AS m
      FROM d GROUP BY 1, 2)
SELECT strftime(run_date, '%Y-%m-%d') AS date,
       CAST(sum(n) AS BIGINT) AS total_orders,
       CAST(round(sum(m), 2) AS DOUBLE) AS total_revenue,
       first(category ORDER BY m DESC, category) FILTER (WHERE category IS NOT NULL) AS top_category,
       coalesce(map_from_entries(list(struct_pack(key := category, value := CAST(m AS DOUBLE)) ORDER BY category)
                                 FILTER (WHERE category IS NOT NULL)), MAP {{}}) AS category_breakdown
FROM c GROUP BY run_date
"""

JOIN_FANOUT_SQL = f"""
WITH d AS ({DAY_TABLE_SQL}),
c AS (SELECT {_FILE_DATE} AS run_date, count(*) AS n FROM order_lines
      WHERE lower(order_status) = 'completed' GROUP BY 1)
SELECT c.run_date, CAST(c.n AS BIGINT) AS completed_lines, CAST(count(*) AS BIGINT) AS stored_rows
FROM c JOIN d ON c.run_date = d.run_date
WHERE c.run_date IS NOT NULL
GROUP BY c.run_date, c.n
"""

_CALENDAR = f"""
cal AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
        FROM (SELECT {_FILE_DATE} AS run_date FROM order_lines) WHERE run_date IS NOT NULL)
"""

LOAD_METRICS_SQL = f"""
WITH {_CALENDAR},
f AS (SELECT {_FILE_DATE} AS run_date, count(*) AS file_lines,
             count(*) FILTER (WHERE lower(order_status) = 'completed') AS completed_lines
      FROM order_lines GROUP BY 1),
s AS (SELECT run_date, count(*) AS stored_rows FROM ({DAY_TABLE_SQL}) GROUP BY 1)
SELECT cal.run_date, CAST(coalesce(f.file_lines, 0) AS BIGINT) AS file_lines,
       CAST(coalesce(f.completed_lines, 0) AS BIGINT) AS completed_lines,
       CAST(coalesce(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       coalesce(s.stored_rows, 0) > 0 AS has_orders
FROM cal LEFT JOIN f ON cal.run_date = f.run_date LEFT JOIN s ON cal.run_date = s.run_date
"""

SKIP_EMPTY_DAYS_SQL = f"""
WITH {_CALENDAR},
f AS (SELECT {_FILE_DATE} AS run_date, count(*) AS lines,
             count(*) FILTER (WHERE lower(order_status) = 'completed') AS completed
      FROM order_lines GROUP BY 1)
SELECT cal.run_date, CASE WHEN coalesce(f.lines, 0) = 0 THEN 'no file' ELSE 'no completed orders' END AS reason
FROM cal LEFT JOIN f ON cal.run_date = f.run_date
WHERE coalesce(f.completed, 0) = 0
"""

RUN_DIGEST_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL}),
a AS (SELECT count(*) AS alerts FROM inventory i JOIN products p ON i.product_id = p.product_id
      WHERE i.stock_on_hand <= 100)
SELECT s.date, s.total_orders, s.total_revenue, s.top_category, CAST(a.alerts AS BIGINT) AS alerts
FROM s, a
"""
