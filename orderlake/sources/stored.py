"""Read stored day partitions back as a catalog table, through SQL text.

The day store is a folder of Parquet files partitioned by run date.
Registering it as an external table (and discovering its partitions) lets
any SQL client of the session's catalog query it; Spark reads the partitions
in parallel and prunes folders on ``run_date`` filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.sinks.files import PLACEHOLDER


def register_day_store(spark: SparkSession, name: str, location: str, schema: T.StructType, partitions: list[str]) -> str:
    """Make the day store at ``location`` readable as ``name``, with the columns of ``schema``.

    ``name`` is a view over an external table of the store's files, and leaves out
    the placeholder rows of emptied partitions.
    """
    stored = T.StructType([*schema.fields, T.StructField(PLACEHOLDER, T.BooleanType())])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)
    files = f"{name}_files"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {files} RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(schema.fieldNames())} FROM {files} WHERE {PLACEHOLDER} IS NULL")
    return name


def scan_table(spark: SparkSession, table_or_sql: str) -> DataFrame:
    """A stored table by name, or the result of an SQL query over stored tables."""
    text = table_or_sql.strip()
    if " " in text:
        return spark.sql(text)
    return spark.table(text)
