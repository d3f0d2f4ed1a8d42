"""Ready-to-run jobs over the raw landing exports (``landing_files`` table).

Each function takes ``(spark, tables_dir)`` and reads
``tables_dir/landing_files.parquet``: one row per landed CSV file.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import JobError
from orderlake.functions import strict
from orderlake.operators import validation as V
from orderlake.schemas import INVENTORY_CONTRACT, ORDER_FILE_COLUMNS, ORDERS_CONTRACT, PRODUCTS_CONTRACT
from orderlake.session import stored
from orderlake.sources import exports as X
from orderlake.sources import landing as L
from orderlake.sources import tables as T


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.landing_files(spark, tables_dir)


def parsed_orders(landing: DataFrame, files: DataFrame | None = None, dialect: L.Dialect = L.COMMA) -> DataFrame:
    """Text rows of every order file, aligned by column name."""
    fs = L.order_files(landing) if files is None else files
    return L.parse_lines(fs, canonical=ORDER_FILE_COLUMNS, dialect=dialect)


def parse_order_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order CSV of every shop as text rows aligned by header name."""
    return parsed_orders(_landing(spark, tables_dir))


def discover_order_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's order files with date token, token date and path rank."""
    return X.discover_order_files(_landing(spark, tables_dir))


def tell_failures(failing: DataFrame, shops: DataFrame) -> None:
    """Warn of the shops whose jobs fail (``shop``, ``error``); raise if every one of ``shops`` does."""
    total = failing.count()
    if not total:
        return
    errors = "; ".join(r.error for r in failing.orderBy("shop").limit(20).collect())
    if total == shops.select("shop").distinct().count():
        raise JobError(f"all {total} shops fail; the first: {errors}")
    warnings.warn(f"{total} shops fail; the first: {errors}", stacklevel=3)


def prune_files_by_date_job(
    spark: SparkSession, tables_dir: str, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """Whether each order file is kept by a date window, judged by its name.

    A warning names the shops that keep no file; if none keeps any, the job fails.
    """
    landing = _landing(spark, tables_dir)
    listing = X.prune_files_by_date(landing, start_date, end_date)
    tell_failures(X.shops_without_files(landing, listing), L.files(landing))
    return listing


def scan_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows as text, of each shop that has both dimension files.

    A warning names the shops that lack one; if every shop does, the job fails.
    """
    landing = _landing(spark, tables_dir)
    check = stored(X.dimension_check(landing), "dimension-files")
    tell_failures(check.where("error is not null"), check)
    rows = X.dimension_rows(landing, "inventory", check)
    cols = [c for c, _ in INVENTORY_CONTRACT]
    return rows.select("shop", "file_line", *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in cols])


def source_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines per order file, counted by the ``_source`` every row carries."""
    rows = parsed_orders(_landing(spark, tables_dir))
    return rows.groupBy("shop", "_source").agg(F.count(F.lit(1)).alias("lines"))


def require_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract columns each order file's header lacks, and whether its shop fails."""
    return X.header_gaps(_landing(spark, tables_dir))


def _report(rows: DataFrame, files: DataFrame, table: str, contract) -> DataFrame:
    return V.failure_report(rows, table, contract, files).select("shop", "column", "failures", "example")


def validate_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, every orders contract column that fails, with a count and an example."""
    landing = _landing(spark, tables_dir)
    files = L.order_files(landing)
    return _report(parsed_orders(landing, files), files, "orders", ORDERS_CONTRACT)


def _dimension_report(landing: DataFrame, which: str, contract) -> DataFrame:
    names = L.PRODUCTS_FILES[:1] if which == "products" else L.INVENTORY_FILES[:1]
    files = L.dimension_file(landing, names)
    return _report(L.parse_lines(files), files, which, contract)


def validate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, every products contract column that fails."""
    return _dimension_report(_landing(spark, tables_dir), "products", PRODUCTS_CONTRACT)


def validate_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, every inventory contract column that fails."""
    return _dimension_report(_landing(spark, tables_dir), "inventory", INVENTORY_CONTRACT)


def _coerced(spark: SparkSession, tables_dir: str, column: str, kind: str) -> DataFrame:
    rows = parsed_orders(_landing(spark, tables_dir))
    raw = F.col(column) if column in rows.columns else F.lit(None).cast("string")
    value, ok = strict(kind, raw)
    return rows.select("shop", "_source", "file_line", raw.alias("raw"), value.alias("value"), ok.alias("ok"))


def coerce_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line's qty text strictly converted to a 64-bit integer."""
    return _coerced(spark, tables_dir, "qty", "int")


def coerce_float_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line's unit_price text strictly converted to a double."""
    return _coerced(spark, tables_dir, "unit_price", "float")


def coerce_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line's order_date text strictly converted to a zone-less timestamp."""
    return _coerced(spark, tables_dir, "order_date", "timestamp")


def coerce_string_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each products file's category as contract text (missing becomes ``nan``)."""
    landing = _landing(spark, tables_dir)
    rows = L.parse_lines(L.dimension_file(landing, L.PRODUCTS_FILES[:1]))
    raw = F.col("category") if "category" in rows.columns else F.lit(None).cast("string")
    return rows.select("shop", "file_line", strict("text", raw)[0].alias("value"))


def scan_day(landing: DataFrame, run_date: str | dt.date | None = None) -> DataFrame:
    """Every data line of each shop's ``orders_<yyyyMMdd>.csv`` for ``run_date``.

    Without a date, the latest day that has daily files is read.  A missing or
    header-only file gives no rows.
    """
    day = run_date if run_date is not None else X.latest_daily_date(landing)
    fs = X.daily_files(landing, day)
    cols = ["order_id", "order_date", "user_id", "order_status", "product_id", "qty", "unit_price", "order_total", "channel"]
    return L.parse_lines(fs, columns=cols).drop("_source")


def scan_day_job(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """One day's order file per shop, parsed (default: the latest landed day)."""
    return scan_day(_landing(spark, tables_dir), run_date)
