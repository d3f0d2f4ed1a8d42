"""Raw CSV exports as they land, parsed with Spark.

A *landing frame* has one row per file: ``file_name`` (``shop/base name``,
relative to the landing root), ``body`` (the whole UTF-8 text) and
``modified_at``.  It comes from the ``landing_files`` table or, for files on a
shared file system, from :func:`read_landing_dir`.

Each shop folder is one data directory.  Files are parsed as RFC 4180 CSV by
Spark's own CSV parser (``from_csv``): commas inside double quotes stay in the
value and doubled quotes become one quote.  The first line is the header;
every later non-empty line is one row, numbered by its line in the file
(header is line 1).  Columns are aligned by header name, so files with
different column orders or missing columns line up; a column a file lacks is
null.  Empty fields and the tokens ``NA``, ``N/A``, ``NULL``, ``null``,
``NaN``, ``nan`` and ``None`` become null; other text is kept as written.

Only the set of distinct header lines is brought to the driver, to fix the
output columns; it is bounded by the number of export formats, not by data.
"""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import base_name, folder_name, null_if_token

ORDERS_PATTERN = "orders*.csv"

# Accepted names of the dimension files: the batch form takes the lower-case
# name only, the daily form also a capitalised one.
PRODUCTS_FILES = ("products.csv", "Products.csv")
INVENTORY_FILES = ("inventory.csv", "Inventory.csv")


@dataclass(frozen=True)
class Dialect:
    """How an export separates and quotes its fields; a quote inside a quoted field is doubled."""

    separator: str = ","
    quote: str = '"'


COMMA = Dialect()


DIMENSION_FILES = (*PRODUCTS_FILES, *INVENTORY_FILES)
# Glob of the dimension file names, in either accepted spelling.
DIMENSION_GLOB = "{" + ",".join(DIMENSION_FILES) + "}"


def read_landing_dir(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """A landing frame from files under ``root/<shop>/``: one row per file.

    Files are read whole (``wholetext``), so a file's header and its lines stay
    together in one row; zero-byte files are listed with an empty body.
    ``names`` is a glob on the base names to read; without any such file the
    frame is empty.  :func:`orderlake.sources.folders.parse_folder` reads files
    that are too large for one task.
    """
    raw = spark.read.format("text").option("wholetext", True).option("pathGlobFilter", names).load(f"{root.rstrip('/')}/*")
    return raw.select(
        F.concat_ws("/", path_part(2), path_part(1)).alias("file_name"), F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("modified_at")
    )


def path_part(from_end: int) -> Column:
    """A name in the path of the file that a row was read from; 1 is the base name, 2 its folder."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -from_end)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def glob_regex(pattern: str) -> str:
    """An anchored, case-sensitive regular expression for a file-name glob."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def files(landing: DataFrame) -> DataFrame:
    """Landing rows with ``shop`` (folder) and ``base`` (base name) added."""
    return landing.select(
        folder_name("file_name").alias("shop"),
        "file_name",
        base_name("file_name").alias("base"),
        *[c for c in landing.columns if c not in ("file_name",)],
    )


def matching(landing_files: DataFrame, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """Files whose base name matches a glob (case-sensitive)."""
    return landing_files.where(F.col("base").rlike(glob_regex(pattern)))


def header_line(body: Column) -> Column:
    """The text before the first line end of any kind."""
    return F.substring_index(F.substring_index(body, "\n", 1), "\r", 1)


def _parse_header(line: str, dialect: Dialect = COMMA) -> list[str]:
    if line == "":
        return []
    return next(csv.reader(io.StringIO(line), delimiter=dialect.separator, quotechar=dialect.quote, doublequote=True))


def header_names(landing_files: DataFrame, dialect: Dialect = COMMA) -> tuple[list[list[str]], int]:
    """The distinct headers among ``landing_files`` and the widest one's size."""
    return parsed_headers(landing_files.select(header_line(F.col("body"))), dialect)


def parsed_headers(lines: DataFrame, dialect: Dialect = COMMA) -> tuple[list[list[str]], int]:
    """The names in each distinct header line (the only column of ``lines``) and the widest one's size."""
    headers = [_parse_header(row[0], dialect) for row in lines.distinct().collect()]
    width = max([len(h) for h in headers] + [1])
    return headers, width


def column_union(headers: list[list[str]], canonical: list[str] | None = None) -> list[str]:
    """All header names: the canonical ones first in their order, then the rest sorted."""
    names = {n for h in headers for n in h}
    first = [c for c in (canonical or []) if c in names]
    return first + sorted(names - set(first))


def csv_fields(text: Column, width: int, dialect: Dialect = COMMA) -> Column:
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    parsed = F.from_csv(text, schema, {"sep": dialect.separator, "quote": dialect.quote, "escape": dialect.quote, "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def parse_lines(
    landing_files: DataFrame,
    columns: list[str] | None = None,
    canonical: list[str] | None = None,
    keep: list[str] | None = None,
    dialect: Dialect = COMMA,
) -> DataFrame:
    """Parse every file of a (filtered) landing frame into aligned text rows.

    Output: ``shop``, ``_source`` (base name), ``file_line``, the ``keep``
    columns of the landing frame, then one text column per name in
    ``columns`` (default: the union of all headers, canonical names first).
    """
    headers, width = header_names(landing_files, dialect)
    if columns is None:
        columns = column_union(headers, canonical)
    keep = keep or []
    # The header is parsed below the explode, once per file; beside it, every
    # line would carry the file's whole text and parse the header again.
    named = landing_files.select(
        "shop",
        F.col("base").alias("_source"),
        *keep,
        csv_fields(header_line(F.col("body")), width, dialect).alias("__header"),
        F.split(F.col("body"), "\n").alias("__lines"),
    )
    lines = named.select("shop", "_source", *keep, "__header", F.posexplode("__lines").alias("__pos", "__line"))
    return aligned_fields(lines.withColumn("file_line", F.col("__pos") + 1), columns, width, keep, dialect)


def aligned_fields(
    lines: DataFrame, columns: list[str], width: int, keep: list[str] | None = None, dialect: Dialect = COMMA
) -> DataFrame:
    """Text rows from numbered lines: the value under each name of ``columns`` in the line's own header.

    ``lines`` has ``shop``, ``_source``, ``file_line``, the text ``__line``, its
    file's header fields ``__header`` and the ``keep`` columns.  Headers and
    empty lines give no row.
    """
    keep = keep or []
    line = F.regexp_replace(F.col("__line"), "\r$", "")
    data = lines.where((F.col("file_line") > 1) & (line != "")).select(
        "shop", "_source", F.col("file_line").cast("long").alias("file_line"), *keep, "__header", csv_fields(line, width, dialect).alias("__fields")
    )
    raw = []
    for name in columns:
        pos = F.array_position(F.col("__header"), F.lit(name))
        raw.append(F.when(pos > 0, F.try_element_at(F.col("__fields"), pos.cast("int"))).alias(name))
    picked = data.select("shop", "_source", "file_line", *keep, *raw)
    values = [F.col(c) for c in ("shop", "_source", "file_line", *keep)]
    values += [null_if_token(F.col(name)).alias(name) for name in columns]
    # The rows leave through a generator: Catalyst does not push later filters
    # below it, so a filter on a parsed column never re-inlines the parse.
    return picked.select(F.inline(F.array(F.struct(*values))))


def order_files(landing: DataFrame, pattern: str = ORDERS_PATTERN) -> DataFrame:
    """The order exports of every shop (base name matching ``pattern``)."""
    return matching(files(landing), pattern)


def dimension_file(landing: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Each shop's dimension file: the first accepted name present, by preference."""
    fs = files(landing).where(F.col("base").isin(list(names)))
    pref = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("base"))
    best = fs.groupBy("shop").agg(F.min(pref).alias("__pref"))
    return fs.join(best, (fs["shop"] == best["shop"]) & (pref == best["__pref"]), "left_semi")
