"""Exports read from folders, in splits, and in other dialects.  All exports are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import spark_rows
from orderlake.schemas import ORDER_FILE_COLUMNS
from orderlake.sources import folders
from orderlake.sources import landing as L

CHANNELS = ["web, app", 'say "hi"', "it's; fine", "''", "'", ";", " padded ", "", "NA", "tab\there", "Zürich | Süd"]
HEADERS = [
    ["order_id", "order_date", "user_id", "order_status", "product_id", "qty", "unit_price", "channel"],
    ["order_id", "channel", "qty"],
]


def written(rows: list[list[str]], dialect: L.Dialect) -> str:
    def field(text: str) -> str:
        special = dialect.separator in text or dialect.quote in text
        return dialect.quote + text.replace(dialect.quote, dialect.quote * 2) + dialect.quote if special else text

    return "".join(dialect.separator.join(map(field, row)) + "\n" for row in rows)


def exports(lines: int = 40) -> dict[str, list[list[str]]]:
    found = {}
    for number, (shop, header) in enumerate([("s1", HEADERS[0]), ("s1", HEADERS[1]), ("süd +1", HEADERS[0])]):
        values = lambda n: {"order_id": str(n), "channel": CHANNELS[n % len(CHANNELS)], "qty": "2"}
        found[f"{shop}/orders_2024010{number + 1}.csv"] = [header] + [[values(n).get(c, "x") for c in header] for n in range(lines)]
    return found


def landing(spark, bodies: dict[str, str]):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 1, 2)) for k, v in bodies.items()], "file_name string, body string, modified_at timestamp_ntz")


@pytest.mark.parametrize("separator, quote", [(";", "'"), ("\t", '"'), ("|", "~")])
def test_other_dialects_give_the_same_rows(spark, separator, quote):
    dialect = L.Dialect(separator, quote)
    plain = L.order_files(landing(spark, {name: written(rows, L.COMMA) for name, rows in exports().items()}))
    other = L.order_files(landing(spark, {name: written(rows, dialect) for name, rows in exports().items()}))
    want = L.parse_lines(plain, canonical=ORDER_FILE_COLUMNS)
    got = L.parse_lines(other, canonical=ORDER_FILE_COLUMNS, dialect=dialect)
    assert got.columns == want.columns and spark_rows(got) == spark_rows(want)
    assert {"web, app", 'say "hi"', "it's; fine", "'", " padded "} <= {r.channel for r in got.collect()}


@pytest.fixture()
def folder(scratch) -> str:
    for name, rows in exports(3000).items():
        os.makedirs(f"{scratch}/{name.split('/')[0]}", exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(written(rows, L.COMMA))
    with open(f"{scratch}/s1/orders_empty.csv", "w"), open(f"{scratch}/s1/returns.csv", "w") as other:
        other.write("not an order file\n1\n")
    return scratch


def test_a_large_export_is_read_by_several_tasks(spark, folder):
    whole = L.parse_lines(L.order_files(L.read_landing_dir(spark, folder)), canonical=ORDER_FILE_COLUMNS)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = folders.parse_folder(spark, folder, canonical=ORDER_FILE_COLUMNS)
        assert spark.read.text(f"{folder}/s1/orders_20240101.csv").rdd.getNumPartitions() > 3
        got = spark_rows(split)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split.columns == whole.columns and len(got) == 9000 and got == spark_rows(whole)
    assert {r.shop for r in split.select("shop").distinct().collect()} == {"s1", "süd +1"}


def test_a_folder_without_exports_gives_no_rows(spark, folder):
    assert folders.parse_folder(spark, folder, "refunds*.csv").count() == 0
    assert L.read_landing_dir(spark, folder, L.DIMENSION_GLOB).count() == 0
