"""Raw exports in a folder, read in splits, so that one huge file is shared out over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import stored
from orderlake.sources import landing as L


def parse_folder(
    spark: SparkSession, root: str, pattern: str = L.ORDERS_PATTERN, canonical: list[str] | None = None, dialect: L.Dialect = L.COMMA
) -> DataFrame:
    """The rows of :func:`orderlake.sources.landing.parse_lines`, from files of any size ``root/<shop>/<pattern>``.

    Spark reads large files in splits.  Lines are numbered within their split, and
    the number of lines in the splits before it is added; only these counts and
    the first lines, one row per split, are gathered by file.  The lines are
    stored first, because another read of the folder might be split elsewhere.
    """
    raw = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(f"{root.rstrip('/')}/*")
    lines = stored(
        raw.select(
            L.path_part(2).alias("shop"), L.path_part(1).alias("_source"),
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("__line"),
        ),
        "export-lines",
    )
    in_file = Window.partitionBy("shop", "_source").orderBy("split")
    earlier = F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = stored(
        lines.groupBy("shop", "_source", "split")
        .agg(F.count("*").alias("lines"), F.min("place").alias("first"), L.header_line(F.min_by("__line", "place")).alias("line"))
        .select("shop", "_source", "split", (earlier - F.col("first") + 1).alias("shift"), F.first("line").over(in_file).alias("line")),
        "export-splits",
    )
    headers, width = L.parsed_headers(splits.select("line"), dialect)
    numbered = lines.join(splits, ["shop", "_source", "split"]).select(
        "shop", "_source", (F.col("place") + F.col("shift")).alias("file_line"), "__line", L.csv_fields(F.col("line"), width, dialect).alias("__header")
    )
    return L.aligned_fields(numbered, L.column_union(headers, canonical), width, dialect=dialect)
