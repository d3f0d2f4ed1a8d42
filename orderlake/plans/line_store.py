"""A store of every order line's newest state, brought up to date file by file.

Later daily files send lines again with a new status.  A new file is merged into
the stored lines of the months in which its lines were ordered; other months are
not read.  Each month has two slots: the merged lines go to the one that is not
in use, and a small commit, written last, says which slot counts and which files
the store holds.  An update that breaks off therefore changes nothing, and a file
that the store holds is not merged again.  One update may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.sales import LINE_KEY, line_versions, newest_versions
from orderlake.session import stored
from orderlake.sinks import files as S
from orderlake.streaming.revenue import ORDER_LINES_SCHEMA

_LINE_FIELDS = [f for f in ORDER_LINES_SCHEMA.fields if f.name in (*LINE_KEY, "order_status", "source_file")]
STORE_SCHEMA = T.StructType(
    [*_LINE_FIELDS, T.StructField("versions", T.LongType()), T.StructField("month", T.StringType()), T.StructField("slot", T.IntegerType())]
)
#: A commit names a month and its slot, or a file that the store holds since then.
COMMIT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("slot", T.IntegerType()), T.StructField("file", T.StringType()), T.StructField("number", T.LongType())]
)
#: A month's lines are merged and written in up to so many tasks.
SHARES = 32


def slots_in_use(commits: DataFrame) -> dict[str, int]:
    """The slot in use for each month; as many as the history has months."""
    latest = commits.where("month is not null").groupBy("month").agg(F.max_by("slot", "number").alias("slot"))
    return {r.month: r.slot for r in latest.collect()}


def in_slots(lines: DataFrame, slots: dict[str, int]) -> DataFrame:
    """The stored lines of the given months and slots; only their folders are read."""
    held = [[month for month, used in slots.items() if used == slot] for slot in (0, 1)]
    return lines.where((F.col("slot") == 0) & F.col("month").isin(held[0]) | (F.col("slot") == 1) & F.col("month").isin(held[1]))


def update_current_lines(spark: SparkSession, order_lines: DataFrame, root: str) -> list[str]:
    """Merge the files among ``order_lines`` that the store under ``root`` does not hold yet; returns the months changed.

    A file has to arrive whole.  Files may come one by one, in any order, or all
    at once: the stored lines are the same.
    """
    base = root.rstrip("/")
    commits = S.read_store(spark, f"{base}/commits", COMMIT_SCHEMA)
    held = commits.where("file is not null").select(F.col("file").alias("source_file"))
    new = order_lines.join(held, "source_file", "left_anti")
    # A month's name is the folder of its lines; lines without a date share one.
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))
    reduced = line_versions(new).withColumn("month", month)
    found = stored(new.select(month.alias("month"), "source_file").distinct(), "new-files")
    months = sorted(r.month for r in found.select("month").distinct().collect())
    if not months:
        return []
    slots = slots_in_use(commits)
    earlier = in_slots(S.read_store(spark, f"{base}/lines", STORE_SCHEMA), {m: slots[m] for m in months if m in slots})
    to_first = F.col("month").isin([m for m in months if slots.get(m, 1) == 1])
    # Dealt out by month and share, all versions of a line meet where its month is written, in one shuffle.
    versions = earlier.select(reduced.columns).union(reduced).withColumn("share", F.pmod(F.xxhash64(*LINE_KEY), F.lit(SHARES)))
    newest = newest_versions(versions.repartition("month", "share"), "month", "share")
    merged = newest.withColumn("slot", F.when(to_first, 0).otherwise(1))
    S.replace_partitions(merged.select(*STORE_SCHEMA.fieldNames()), f"{base}/lines", ["slot", "month"], None, True)
    number = commits.agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    changed = spark.createDataFrame([(m, 1 - slots.get(m, 1), None) for m in months], "month string, slot int, file string")
    files = found.select(F.lit(None).cast("string"), F.lit(None).cast("int"), "source_file").where("source_file is not null").distinct()
    S.replace_partitions(changed.union(files).withColumn("number", F.lit(number).cast("long")).coalesce(1), f"{base}/commits", ["number"])
    return months


def read_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of each stored order line and how many versions were sent."""
    base = root.rstrip("/")
    slots = slots_in_use(S.read_store(spark, f"{base}/commits", COMMIT_SCHEMA))
    return in_slots(S.read_store(spark, f"{base}/lines", STORE_SCHEMA), slots).drop("month", "slot")
