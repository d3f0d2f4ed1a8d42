"""Shared helpers: stored tables, intermediate tables and grouped Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import work_dir

#: ASCII white space, the separators of words and the padding of lines.
ASCII_SPACE = b" \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor repeats at most the tasks of the
    next step, and Spark knows the exact size of what it joins.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null gives no bytes."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def blocks_of_cells(batches: Iterable[pa.RecordBatch], cell: str, rows: int) -> Iterator[pa.Table]:
    """Cut batches sorted by ``cell`` into tables that hold only whole cells.

    Each table ends at the first cell border after ``rows`` rows, so small
    cells share a table and only one table is in memory at a time.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(cell).to_numpy(zero_copy_only=False)
        start = 0
        before = held[-1].column(cell)[-1].as_py() if held else keys[0]
        borders = np.flatnonzero(np.concatenate(([keys[0] != before], keys[1:] != keys[:-1])))
        for border in borders:
            if count + border - start >= rows:
                if border > start:
                    held.append(batch.slice(start, border - start))
                yield pa.Table.from_batches(held)
                held, count, start = [], 0, int(border)
        if start < batch.num_rows:
            held.append(batch.slice(start))
            count += batch.num_rows - start
    if held:
        yield pa.Table.from_batches(held)


def deal_into_cells(rows: DataFrame, bucket: list[str], member: str, block_rows: int) -> DataFrame:
    """Give each row the cells in which it meets every other row of its bucket.

    A bucket of up to ``block_rows`` rows is one cell.  A larger one is split
    into blocks, and each pair of blocks is a cell of its own, so that no task
    needs a whole bucket and no pair of rows is left out.  Adds ``cell`` and
    the row's own ``block``.
    """
    large = stored(
        rows.groupBy(*bucket).count().where(F.col("count") > block_rows)
        .select(*bucket, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")),
        "large-buckets",
    )
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(large, bucket, "left")
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(*bucket, F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_blocks", "_other")
    )


def lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0 to size - 1 joined by links left-right: the lowest row each reaches."""
    low = np.arange(size)
    while len(left):
        least = np.minimum(low[left], low[right])
        before = low.copy()
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
        low = low[low]
        if np.array_equal(low, before):
            break
    return low


def slices_of_texts(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut an Arrow column of texts into slices of about ``most_bytes`` bytes, each with its first row's number.

    A longer text is a slice of its own.  Null texts become empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop
