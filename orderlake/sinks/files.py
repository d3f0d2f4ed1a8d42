"""File sinks: Parquet datasets, a day-partitioned store, JSON and CSV reports.

Replacing data uses Spark's overwrite save mode on the dataset or partition
path being replaced, so a rerun never appends a second copy.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The column that marks the placeholder row of an emptied partition.
PLACEHOLDER = "_placeholder"


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a Parquet dataset, replacing whatever ``path`` held; parents are created."""
    df.write.mode("overwrite").parquet(path)
    return path


def _partition_path(spark: SparkSession, root: str, values: dict[str, object]) -> str:
    """The partition's folder, named and escaped as Spark's writers do."""
    named = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join([root.rstrip("/"), *(named(k, str(v)) for k, v in values.items())])


def replace_partition(df: DataFrame, root: str, values: dict[str, object], fmt: str = "parquet") -> None:
    """Replace one partition of a store (e.g. ``{"run_date": d, "shop": s}``), even with zero rows.

    ``df`` holds the partition's rows without the partition columns.
    Overwriting the partition path clears it when ``df`` is empty, where a
    dynamic overwrite would leave the old rows in place.
    """
    df.write.mode("overwrite").format(fmt).save(_partition_path(df.sparkSession, root, values))


def replace_partitions(df: DataFrame, root: str, columns: list[str], emptied: DataFrame | None = None, clustered: bool = False) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite), and empty those in ``emptied``.

    Rows are clustered by the partition columns with a ``rebalance`` hint, so
    each task writes few partitions, and adaptive execution splits a
    partition holding a large share of the rows over several tasks (and
    files) instead of sending it to one.  Rows that are ``clustered`` already
    are written as they lie.

    ``emptied`` has the partition columns alone, and no partition of ``df``.  An
    emptied partition gets one row marked as a placeholder, which
    :func:`read_store` leaves out, so any number of them costs no further job.
    """
    if emptied is not None:
        placeholders = emptied.select(*columns).distinct().withColumn(PLACEHOLDER, F.lit(True))
        df = df.withColumn(PLACEHOLDER, F.lit(None).cast("boolean")).unionByName(placeholders, allowMissingColumns=True)
    (
        (df if clustered else df.hint("rebalance", *columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(root)
    )


def _spread(df: DataFrame, folders: list[str]) -> DataFrame:
    """Deal small folders to a fixed number of tasks.

    Making a folder takes far longer than writing its few lines.  Dealt out by
    their bytes, all folders would go to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *folders)


def blank_folders(folders: DataFrame, root: str, line: str = "") -> None:
    """Replace the content of report folders by one ``line``, such as a CSV header; ``folders`` names them by its columns."""
    (
        _spread(folders, folders.columns).distinct().withColumn("value", F.lit(line))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders.columns)
        .text(root)
    )


def clear_partitions(
    spark: SparkSession, schema: T.StructType, root: str, partitions: list[dict[str, object]], fmt: str = "parquet"
) -> None:
    """Make the given partitions empty (e.g. shop-days that now have no rows)."""
    for values in partitions:
        data_schema = T.StructType([f for f in schema.fields if f.name not in values])
        replace_partition(spark.createDataFrame([], data_schema), root, values, fmt)


def read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A partitioned store read back with its declared schema.

    Filters on partition columns prune whole folders.  A store that does not
    exist yet reads as empty, and so do emptied partitions.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    marked = T.StructType([*schema.fields, T.StructField(PLACEHOLDER, T.BooleanType())])
    return spark.read.schema(marked).parquet(root).where(F.col(PLACEHOLDER).isNull()).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_json_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """JSON records written by :func:`write_json_records`, with a declared schema."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(root).select(*schema.fieldNames())


def write_json_records(df: DataFrame, root: str, key: str = "date", by: list[str] | None = None) -> None:
    """One JSON object per row, in a folder per ``key`` value (and ``by`` columns).

    Null fields are written, not omitted.  The key is copied into a folder
    column so each record still carries it.  Folders present in ``df`` are
    replaced; others are left alone.
    """
    folders = ["day", *(by or [])]
    (
        _spread(df.withColumn("day", F.col(key)), folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy(*folders)
        .json(root)
    )


def write_csv_per_day(
    df: DataFrame, root: str, order: list[str], key: str = "date", by: list[str] | None = None, drop: list[str] | None = None
) -> None:
    """A CSV file with a header line per ``key`` value (and ``by`` columns) as folders.

    Lines are in the order of the columns ``order``; columns in ``drop`` only
    serve that.  Folders present in ``df`` are replaced; others are left alone.
    """
    folders = [key, *(by or [])]
    (
        df.hint("rebalance", *folders)
        .sortWithinPartitions(*folders, *order)
        .drop(*(drop or []))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*folders)
        .csv(root)
    )
