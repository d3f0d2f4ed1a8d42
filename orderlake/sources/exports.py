"""File-level steps over the landing exports: discovery, date pruning,
dimension files, single-day reads and header checks.

All of them work on the file listing (one row per file), so their cost grows
with the number of files, not with the number of order lines; file bodies are
only opened by :func:`orderlake.sources.landing.parse_lines`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import date_token, parse_day, token_date
from orderlake.schemas import ORDERS_CONTRACT
from orderlake.sources import landing as L

# The daily pipeline reads only files named exactly orders_YYYYMMDD.csv.
DAILY_FILE_REGEX = r"^orders_(\d{8})\.csv$"


def discover_order_files(landing: DataFrame, pattern: str = L.ORDERS_PATTERN) -> DataFrame:
    """Each shop's order files with their date token, ranked in path order.

    Columns: shop, file_name, token, token_date, rank.  Zero-byte files are
    listed too.  ``token`` is the first run of 8 digits in the base name
    without its last extension; ``token_date`` is null unless it is a real date.
    """
    fs = L.order_files(landing, pattern)
    w = Window.partitionBy("shop").orderBy("file_name")
    return fs.select(
        "shop",
        "file_name",
        date_token("base").alias("token"),
        token_date(date_token("base")).alias("token_date"),
        F.row_number().over(w).cast("long").alias("rank"),
    )


def file_window_rule(start: dt.date | None, end: dt.date | None):
    """The keep rule for a file from its token and token date.

    No bounds: keep every file.  Otherwise keep files without a token, drop
    those whose token is not a real date, and keep dated files inside the
    inclusive window.
    """
    if start is None and end is None:
        return F.lit(True)
    d = F.col("token_date")
    inside = F.lit(True)
    if start is not None:
        inside = inside & (d >= F.lit(start))
    if end is not None:
        inside = inside & (d <= F.lit(end))
    return F.when(F.col("token").isNull(), F.lit(True)).when(d.isNull(), F.lit(False)).otherwise(inside)


def prune_files_by_date(
    landing: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    pattern: str = L.ORDERS_PATTERN,
) -> DataFrame:
    """Per listed order file, whether the date window keeps it (by name only)."""
    rule = file_window_rule(parse_day(start_date), parse_day(end_date))
    return discover_order_files(landing, pattern).select("shop", "file_name", rule.alias("kept"))


def shops_without_files(landing: DataFrame, kept: DataFrame) -> DataFrame:
    """Shops of the landing root that keep no order file: their jobs fail."""
    shops = L.files(landing).select("shop").distinct()
    have = kept.where("kept").select("shop").distinct()
    return shops.join(have, "shop", "left_anti").select(
        "shop", F.concat(F.lit("shop "), F.col("shop"), F.lit(" has no order file in this date window")).alias("error")
    )


def kept_order_files(
    landing: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    pattern: str = L.ORDERS_PATTERN,
) -> DataFrame:
    """The landing rows of the order files the window keeps (with shop and base)."""
    rule = file_window_rule(parse_day(start_date), parse_day(end_date))
    fs = L.order_files(landing, pattern).withColumn("token", date_token("base"))
    fs = fs.withColumn("token_date", token_date("token"))
    return fs.where(rule).drop("token", "token_date")


def dimension_check(landing: DataFrame, daily_form: bool = True) -> DataFrame:
    """Per shop: its products and inventory file names, and an error if one is missing.

    The batch form accepts only ``products.csv`` and ``inventory.csv``; the
    daily form also ``Products.csv`` and ``Inventory.csv``.
    """
    def first_present(names: tuple[str, ...]):
        """The first of the accepted names that a shop has."""
        accepted = names if daily_form else names[:1]
        place = F.array_position(F.array(*map(F.lit, accepted)), F.col("base"))
        return F.min_by("base", F.when(place > 0, place))

    found = L.files(landing).groupBy("shop").agg(
        first_present(L.PRODUCTS_FILES).alias("products_file"), first_present(L.INVENTORY_FILES).alias("inventory_file")
    )
    missing = F.col("products_file").isNull() | F.col("inventory_file").isNull()
    return found.withColumn(
        "error",
        F.when(missing, F.concat(F.lit("shop "), F.col("shop"), F.lit(" lacks its products or inventory file"))),
    )


def dimension_rows(landing: DataFrame, which: str, check: DataFrame) -> DataFrame:
    """Parsed text rows of each shop's ``products`` or ``inventory`` file, of the shops that have both by :func:`dimension_check`."""
    good = check.where("error is null").select("shop", F.col(f"{which}_file").alias("base"))
    return L.parse_lines(L.files(landing).join(good, ["shop", "base"], "left_semi"))


def daily_files(landing: DataFrame, run_date: str | dt.date | None = None) -> DataFrame:
    """Files named exactly ``orders_YYYYMMDD.csv`` with a real date, with ``run_date``.

    With ``run_date`` given, only that day's files (one per shop at most).
    """
    fs = L.files(landing).where(F.col("base").rlike(DAILY_FILE_REGEX))
    fs = fs.withColumn("run_date", token_date(F.regexp_extract("base", DAILY_FILE_REGEX, 1)))
    fs = fs.where(F.col("run_date").isNotNull())
    day = parse_day(run_date)
    return fs if day is None else fs.where(F.col("run_date") == F.lit(day))


def latest_daily_date(landing: DataFrame) -> dt.date | None:
    """The most recent date among the daily files (one aggregate, one value)."""
    row = daily_files(landing).agg(F.max("run_date")).collect()[0]
    return row[0]


def header_gaps(landing: DataFrame, contract: list[tuple[str, str]] = ORDERS_CONTRACT,
                pattern: str = L.ORDERS_PATTERN) -> DataFrame:
    """Per order file with a header: contract columns its header lacks, in order.

    ``shop_fails`` is true for every file of a shop where some contract column
    is missing from all of its files (files are aligned before the check).
    """
    fs = L.order_files(landing, pattern).where(F.length("body") > 0)
    headers, width = L.header_names(fs)
    header = L.csv_fields(L.header_line(F.col("body")), width)
    per_file = fs.select("shop", "file_name", F.filter(header, lambda x: x.isNotNull()).alias("header"))
    wanted = F.array(*[F.lit(c) for c, _ in contract])
    per_file = per_file.withColumn("missing", F.filter(wanted, lambda c: ~F.array_contains(F.col("header"), c)))
    per_shop = per_file.groupBy("shop").agg(F.array_distinct(F.flatten(F.collect_list("header"))).alias("present"))
    per_shop = per_shop.select(
        "shop", (F.size(F.filter(wanted, lambda c: ~F.array_contains(F.col("present"), c))) > 0).alias("shop_fails")
    )
    return per_file.join(per_shop, "shop", "left").select("file_name", "missing", "shop_fails")
