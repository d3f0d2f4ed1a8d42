"""The store of current order lines: files in any order, repeated, or all at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from orderlake.plans import line_store as LS
from orderlake.plans.sales import current_order_lines
from orderlake.sources import tables as T


@pytest.fixture(scope="module")
def lines(spark):
    """Order lines in four files; some lines are sent again, without a date or within one file."""
    made = T.order_lines(spark, data_dir("odd")).withColumn("source_file", F.concat(F.lit("orders_2025120"), F.pmod(F.xxhash64("order_id", "order_status"), F.lit(4)), F.lit(".csv")))
    again = made.where("order_id % 3 = 0").withColumns({"order_status": F.lit("Refunded"), "source_file": F.lit("orders_20251202.csv")})
    return made.union(again).union(again.limit(50).withColumn("order_date", F.lit(None).cast("timestamp_ntz"))).cache()


def test_any_order_of_files_gives_the_same_lines(spark, lines, scratch):
    want = spark_rows(current_order_lines(lines))
    assert sum(r[-1] for r in want) == lines.count()
    LS.update_current_lines(spark, lines, f"{scratch}/at-once")
    assert spark_rows(LS.read_current_lines(spark, f"{scratch}/at-once")) == want
    names = [r.source_file for r in lines.select("source_file").distinct().collect()]
    random.Random(3).shuffle(names)
    for name in [*names[:2], names[0], *names[2:], names[1]]:
        LS.update_current_lines(spark, lines.where(F.col("source_file") == name), f"{scratch}/one-by-one")
    assert spark_rows(LS.read_current_lines(spark, f"{scratch}/one-by-one")) == want


def test_an_update_reads_only_the_months_of_its_lines_and_may_break_off(spark, lines, scratch, monkeypatch):
    dated = lines.where("order_date is not null")
    LS.update_current_lines(spark, dated, scratch)
    before = spark_rows(LS.read_current_lines(spark, scratch))
    late = dated.where("order_date >= '2025-12-01'").limit(20).withColumns({"source_file": F.lit("orders_20260101.csv"), "order_status": F.lit("returned")})
    late = spark.createDataFrame(late.collect(), late.schema)
    replace = LS.S.replace_partitions

    def broken(df, root, *rest):
        if root.endswith("commits"):
            raise RuntimeError("lost")
        replace(df, root, *rest)

    monkeypatch.setattr(LS.S, "replace_partitions", broken)
    with pytest.raises(RuntimeError):
        LS.update_current_lines(spark, late, scratch)
    assert spark_rows(LS.read_current_lines(spark, scratch)) == before
    monkeypatch.undo()
    assert LS.update_current_lines(spark, late, scratch) == ["2025-12"]
    assert spark_rows(LS.read_current_lines(spark, scratch)) == spark_rows(current_order_lines(dated.union(late)))
    assert LS.update_current_lines(spark, late, scratch) == []


def test_an_update_stores_no_second_copy_of_its_lines(spark, lines, scratch, monkeypatch):
    kept, keep = [], LS.stored
    monkeypatch.setattr(LS, "stored", lambda df, purpose: kept.append(keep(df, purpose)) or kept[-1])
    LS.update_current_lines(spark, lines, scratch)
    files_by_month = lines.select("source_file", F.date_format("order_date", "yyyy-MM")).distinct().count()
    assert sum(df.count() for df in kept) == files_by_month < lines.count()
