"""Ready-to-run jobs that store or publish data, then return what was stored.

Each takes ``(spark, tables_dir)``.  Outputs go to a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and, for catalog tables, to
a fresh database, so runs never collide.  The returned DataFrame reads the
stored data back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from orderlake.plans import batch as B
from orderlake.plans import buyer_erasure as BE
from orderlake.plans import daily as D
from orderlake.plans import enrich as E
from orderlake.plans import line_store as LS
from orderlake.plans import loads as G
from orderlake.plans import pipeline as P
from orderlake.plans import reports as R
from orderlake.schemas import DAY_TABLE_COLUMNS
from orderlake.session import stored, work_dir
from orderlake.sinks import files as S
from orderlake.sinks import tables as TS
from orderlake.sources import stored as scan
from orderlake.sources import tables as T_

LOG = logging.getLogger(__name__)


def fresh_database(spark: SparkSession, location: str) -> str:
    """Create a new, uniquely named database whose tables live under ``location``."""
    name = f"orderlake_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


# ---- daily pipeline over the landing exports


def report(spark: SparkSession, result: P.DailyResult, root: str) -> None:
    """Log a load's figures per day, and warn of all shop-days that fail."""
    for r in result.metrics.orderBy(F.desc("run_date")).limit(31).collect():
        LOG.info("run_date=%s rows=%s has_orders=%s", r.run_date, r["count"], r.has_orders)
    G.warn_of_open_failures(spark, root)


def reported(spark: SparkSession, result: P.DailyResult, root: str) -> DataFrame:
    """The stored rows of a load, after :func:`report`."""
    report(spark, result, root)
    return result.rows


def daily_load_job(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Load one day (default: the latest landed day) for every shop; return the stored day.

    The day's row count is logged, and a warning names the shops that failed.
    """
    root = work_dir(spark, "daily-load")
    landing = T_.landing_files(spark, tables_dir)
    return reported(spark, P.daily_load(spark, landing, root, run_date), root)


def backfill_days_job(
    spark: SparkSession, tables_dir: str, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """Load every day of a range (default: all landed days); return the stored days.

    The latest days' row counts are logged, and a warning names the shop-days that failed.
    """
    root = work_dir(spark, "backfill")
    landing = T_.landing_files(spark, tables_dir)
    return reported(spark, P.backfill(spark, landing, root, start_date, end_date), root)


# ---- day store over the loaded order lines

DAY_TABLE_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [f for f in P.DAY_STORE_SCHEMA.fields if f.name in DAY_TABLE_COLUMNS]
)


def store_day_tables(spark: SparkSession, order_lines: DataFrame, products: DataFrame, inventory: DataFrame,
                     store: str) -> DataFrame:
    """Write every file date's day table as its own partition, replacing it.

    Stored days that now have no rows are emptied.  Joins keep every completed
    line, so the files with such lines tell which days have rows.
    """
    files = stored(D.files_with_orders(order_lines), "files-with-orders")
    before = stored(S.read_store(spark, store, DAY_TABLE_SCHEMA).select("run_date").distinct(), "stored-days")
    rows = D.day_tables(order_lines, products, inventory, files).select(*DAY_TABLE_SCHEMA.fieldNames())
    S.replace_partitions(rows, store, ["run_date"], before.join(files, "run_date", "left_anti"))
    return S.read_store(spark, store, DAY_TABLE_SCHEMA)


def replace_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every file date's day table twice; the store holds each day once."""
    store = f"{work_dir(spark, 'day-tables')}/orders"
    args = (T_.order_lines(spark, tables_dir), T_.products(spark, tables_dir), T_.inventory(spark, tables_dir))
    store_day_tables(spark, *args, store)
    return store_day_tables(spark, *args, store)


def current_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every order line in its newest state: first all earlier files, then the latest one."""
    root = work_dir(spark, "current-lines")
    lines = T_.order_lines(spark, tables_dir)
    latest = lines.agg(F.max("source_file")).first()[0]
    LS.update_current_lines(spark, lines.where(F.col("source_file") < latest), root)
    LS.update_current_lines(spark, lines, root)
    return LS.read_current_lines(spark, root)


def forget_inactive_buyers_job(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Store the order lines, remove the identity of buyers inactive for more than ``days`` days, and read them back.

    A warning tells how many buyers were erased.
    """
    root = f"{work_dir(spark, 'erasure')}/order_lines"
    BE.store_order_lines(T_.order_lines(spark, tables_dir), root)
    erased = BE.forget_inactive_buyers(spark, root, days)
    warnings.warn(f"{erased} buyers without an order in {days} days were erased from the stored order lines", stacklevel=2)
    return BE.read_order_lines(spark, root)


# ---- sinks


def write_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order lines to Parquet twice (overwrite) and read them back."""
    path = f"{work_dir(spark, 'parquet')}/order_lines"
    lines = T_.order_lines(spark, tables_dir)
    S.write_parquet(lines, path)
    S.write_parquet(lines, path)
    return spark.read.parquet(path).select(*lines.columns)


def write_table_job(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Write the order lines to a table twice in the given mode; read the table back.

    In ``fail`` mode the second write raises and is reported; the table keeps
    one copy.
    """
    root = work_dir(spark, "table")
    db = fresh_database(spark, root)
    lines = T_.order_lines(spark, tables_dir)
    name = f"{db}.order_lines"
    TS.write_table(lines, name, mode)
    try:
        TS.write_table(lines, name, mode)
    except AnalysisException:  # the table exists
        if mode != "fail":
            raise
    return spark.table(name).select(*lines.columns)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("top_category", T.StringType()),
        T.StructField("category_breakdown", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def write_summary_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish daily summaries as JSON records (one per day) and read them back."""
    root = f"{work_dir(spark, 'summary')}/summary"
    summary = D.daily_summary(T_.order_lines(spark, tables_dir), T_.products(spark, tables_dir),
                              T_.inventory(spark, tables_dir))
    S.write_json_records(summary, root)
    return spark.read.schema(SUMMARY_SCHEMA).json(root).select(*SUMMARY_SCHEMA.fieldNames())


def write_alerts_csv_job(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Publish the stock alerts as a CSV per summarised day; count each file's lines."""
    root = f"{work_dir(spark, 'alerts')}/alerts"
    lines, products, inventory = (T_.order_lines(spark, tables_dir), T_.products(spark, tables_dir),
                                  T_.inventory(spark, tables_dir))
    days = D.daily_summary(lines, products, inventory).agg(F.collect_list("date").alias("dates"))
    alerts = R.stock_alerts(inventory, products, threshold)
    # Stock is one snapshot: its alerts are copied once per summarised day by
    # exploding the (bounded) list of days held in a single broadcast row.
    per_day = alerts.withColumn("__k", F.lit(1)).join(F.broadcast(days.withColumn("__k", F.lit(1))), "__k")
    per_day = per_day.select(*alerts.columns, F.explode("dates").alias("date"))
    S.write_csv_per_day(per_day, root, ["stock_on_hand", "product_id"])
    back = spark.read.option("header", True).option("escape", '"').csv(root)
    return back.groupBy(F.col("date").cast("string").alias("date")).agg(F.count(F.lit(1)).alias("alerts"))


def scan_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write enriched orders to Parquet and read them back with their types."""
    path = f"{work_dir(spark, 'enriched')}/orders"
    enriched = E.enrich_orders(T_.order_lines(spark, tables_dir), T_.products(spark, tables_dir),
                               T_.inventory(spark, tables_dir))
    S.write_parquet(enriched, path)
    cols = ["order_id", "order_date", "product_id", "product_name", "category", "qty", "order_total", "stock_on_hand"]
    return spark.read.parquet(path).select(*cols)


# ---- many branch shops


def shop_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of every branch shop; the JSON summaries written, one per shop and day.

    Days that fail to load, such as all days of a shop without a catalogue or
    stock file, have no summary.  They are listed in the log of loads, which a
    warning names.
    """
    root = work_dir(spark, "branch-days")
    report(spark, P.backfill(spark, T_.shop_exports(spark, tables_dir), root), root)
    schema = T.StructType([T.StructField("shop", T.StringType()), *SUMMARY_SCHEMA.fields])
    return S.read_json_store(spark, f"{root}/reports/summary", schema)


def run_all_shops_job(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Run the batch ETL on every branch shop; what each published or why it failed."""
    exports = T_.shop_exports(spark, tables_dir)
    result = B.batch_etl(spark, exports, work_dir(spark, "branch-batch"), start_date, end_date)
    B.warn_of_failures(result)
    return B.shop_outcomes(result, exports)


# ---- batch ETL


def batch_etl_job(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Batch ETL of every shop's landing exports to one Parquet dataset; its rows."""
    out = work_dir(spark, "batch")
    return B.warn_of_failures(B.batch_etl(spark, T_.landing_files(spark, tables_dir), out, start_date, end_date))


def publish_tables_job(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Batch ETL published as products, inventory and orders tables; the orders table."""
    out = work_dir(spark, "publish")
    db = fresh_database(spark, out)
    landing = T_.landing_files(spark, tables_dir)
    return B.warn_of_failures(B.batch_etl(spark, landing, out, start_date, end_date, "table", db))


def write_window_extract_job(
    spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Per shop, the window-named dataset written by the batch ETL and its row count."""
    out = work_dir(spark, "extract")
    landing = T_.landing_files(spark, tables_dir)
    result = B.batch_etl(spark, landing, out, start_date, end_date)
    B.warn_of_failures(result)
    return B.write_window_extract(result, landing)


def load_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every shop's raw products and inventory files to tables; the products table."""
    out = work_dir(spark, "dimensions")
    db = fresh_database(spark, out)
    rows = B.load_dimensions(spark, T_.landing_files(spark, tables_dir), db, out)
    return rows.select("shop", "file_line", "product_id", "product_name", "category", "price")


# Reference SQL (DuckDB dialect) for the round trips whose stored rows are
# fixed by the input tables, over views named after the tables.
ORDER_LINES_SQL = "SELECT * FROM order_lines"

ORDER_LINES_TWICE_SQL = "SELECT * FROM order_lines UNION ALL SELECT * FROM order_lines"

STORED_DAY_TABLES_SQL = D.DAY_TABLE_SQL

PUBLISHED_SUMMARY_SQL = D.DAILY_SUMMARY_SQL

ENRICHED_READ_BACK_SQL = f"""
SELECT order_id, order_date, product_id, product_name, category, qty, order_total, stock_on_hand
FROM ({E.ENRICHED_ORDERS_SQL})
"""

ALERT_FILE_LINES_SQL = f"""
WITH s AS ({D.DAILY_SUMMARY_SQL}),
a AS (SELECT count(*) AS alerts FROM ({R.STOCK_ALERTS_SQL}))
SELECT s.date, CAST(a.alerts AS BIGINT) AS alerts FROM s, a WHERE a.alerts > 0
"""


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order lines as one table per day, and read them back by SQL."""
    root = work_dir(spark, "stored")
    store_day_tables(spark, T_.order_lines(spark, tables_dir), T_.products(spark, tables_dir), T_.inventory(spark, tables_dir), f"{root}/orders")
    name = f"{fresh_database(spark, f'{root}/catalog')}.orders_by_day"
    table = scan.register_day_store(spark, name, f"{root}/orders", DAY_TABLE_SCHEMA, ["run_date"])
    return scan.scan_table(spark, f"SELECT * FROM {table}")
