"""Landing exports: CSV parsing, file discovery, pruning, headers and validation."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from orderlake.errors import JobError
from orderlake.jobs import landing as LJ
from orderlake.schemas import ORDER_FILE_COLUMNS
from orderlake.sources import exports as X
from orderlake.sources import landing as L
from orderlake.sources import tables as T

LANDING = "file_name string, body string, modified_at timestamp_ntz"
WHEN = dt.datetime(2024, 1, 2, 1, 0)


def landing(spark, files: dict[str, str]):
    return spark.createDataFrame([(k, v, WHEN) for k, v in files.items()], LANDING)


def brute_force_rows(bodies: dict[str, str]) -> list[tuple]:
    """Parse with Python's csv module: (shop, base, line, {column: value})."""
    tokens = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
    out = []
    for name, body in bodies.items():
        shop, base = name.split("/", 1)
        lines = body.split("\n")
        if not lines or lines[0] == "":
            continue
        header = next(csv.reader(io.StringIO(lines[0])))
        for i, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            values = {h: (fields[j] if j < len(fields) and fields[j] not in tokens else None) for j, h in enumerate(header)}
            out.append((shop, base, i, values))
    return out


def test_parse_matches_python_csv_on_every_export(spark, small):
    raw = T.landing_files(spark, small)
    files = L.order_files(raw)
    parsed = L.parse_lines(files, canonical=ORDER_FILE_COLUMNS)
    bodies = {r.file_name: r.body for r in files.select("file_name", "body").collect()}
    want = brute_force_rows(bodies)
    cols = [c for c in parsed.columns if c not in ("shop", "_source", "file_line")]
    got = {(r.shop, r._source, r.file_line): {c: r[c] for c in cols} for r in parsed.collect()}
    assert len(got) == len(want)
    for shop, base, line, values in want:
        row = got[(shop, base, line)]
        for c in cols:
            assert row[c] == values.get(c), (base, line, c)


def test_quotes_tokens_and_mixed_headers(spark):
    # Made-up exports for the test.
    files = {
        "s1/orders_20240101.csv": 'order_id,order_date,user_id,order_status,product_id,qty,unit_price,channel\n'
                                  '1,2024-01-01,7,completed,5,2,1.5,"web, mobile"\n'
                                  '2,2024-01-01,NA,completed,5,N/A,1.5,"phone ""assisted"""\n',
        "s1/orders_20240102.csv": "order_id,order_date,product_id,qty,unit_price,order_status\n"
                                  "3,2024-01-02 10:00:00,6,1,2.0,pending\n\n",
        "s1/orders_20240103.csv": "",
    }
    rows = L.parse_lines(L.order_files(landing(spark, files))).orderBy("file_line", "_source").collect()
    by_id = {r.order_id: r for r in rows}
    assert by_id["1"].channel == "web, mobile"
    assert by_id["2"].channel == 'phone "assisted"' and by_id["2"].user_id is None and by_id["2"].qty is None
    assert by_id["3"].user_id is None and by_id["3"].order_status == "pending" and by_id["3"].file_line == 2
    assert len(rows) == 3


def test_discovery_and_pruning_by_name(spark):
    files = {f"s1/{n}": "order_id\n1\n" for n in
             ["orders_20240101.csv", "orders_20240103.csv", "orders_extra.csv", "orders_20241340.csv",
              "orders_20240102.csv.bak", "returns_20240102.csv", "products.csv"]}
    df = landing(spark, files)
    listed = {r.file_name: (r.token, r.token_date, r["rank"]) for r in X.discover_order_files(df).collect()}
    assert set(listed) == {"s1/orders_20240101.csv", "s1/orders_20240103.csv", "s1/orders_extra.csv",
                           "s1/orders_20241340.csv"}
    assert listed["s1/orders_20241340.csv"][:2] == ("20241340", None)
    assert [listed[k][2] for k in sorted(listed)] == [1, 2, 3, 4]
    kept = {r.file_name for r in X.prune_files_by_date(df, "2024-01-02", "2024-01-03").collect() if r.kept}
    assert kept == {"s1/orders_20240103.csv", "s1/orders_extra.csv"}
    assert all(r.kept for r in X.prune_files_by_date(df).collect())
    none = X.prune_files_by_date(df, "2030-01-01", "2030-01-02")
    assert {r.shop for r in X.shops_without_files(df, none).collect()} == set()
    only_dated = landing(spark, {"s2/orders_20240101.csv": "order_id\n1\n", "s2/products.csv": "x\n"})
    fails = X.shops_without_files(only_dated, X.prune_files_by_date(only_dated, "2030-01-01", "2030-01-02"))
    assert [r.shop for r in fails.collect()] == ["s2"]


def test_header_gaps_fail_a_shop_only_when_all_files_lack_a_column(spark):
    full = "order_id,order_date,user_id,product_id,qty,unit_price,order_status\n1,2024-01-01,1,1,1,1,completed\n"
    files = {
        "a/orders_20240101.csv": full,
        "a/orders_20240102.csv": "order_id,order_date,product_id,qty,unit_price,order_status\n",
        "b/orders_20240101.csv": "order_id,order_date,product_id,qty,unit_price,order_status\n2,2024-01-01,1,1,1,x\n",
    }
    got = {r.file_name: (r.missing, r.shop_fails) for r in X.header_gaps(landing(spark, files)).collect()}
    assert got == {
        "a/orders_20240101.csv": ([], False),
        "a/orders_20240102.csv": (["user_id"], False),
        "b/orders_20240101.csv": (["user_id"], True),
    }


def test_one_failing_shop_does_not_stop_the_others(spark, scratch):
    # Made-up exports: shop b lacks its stock file and has no order file.
    stock = "product_id,warehouse_id,stock_on_hand,last_restock_date\n1,W1,5,2024-01-01\n"
    files = {"a/products.csv": "product_id\n1\n", "a/inventory.csv": stock, "a/orders_20240101.csv": "order_id\n1\n", "b/products.csv": "product_id\n1\n"}
    landing(spark, files).write.parquet(f"{scratch}/landing_files.parquet")
    with pytest.warns(UserWarning, match="1 shops fail; the first: shop b lacks"):
        assert [tuple(r) for r in LJ.scan_dimensions_job(spark, scratch).collect()] == [("a", 2, "1", "W1", "5", "2024-01-01")]
    with pytest.warns(UserWarning, match="1 shops fail; the first: shop b has no order file"):
        assert [tuple(r) for r in LJ.prune_files_by_date_job(spark, scratch).collect()] == [("a", "a/orders_20240101.csv", True)]
    with pytest.raises(JobError, match="all 2 shops fail"):
        LJ.prune_files_by_date_job(spark, scratch, "2030-01-01", "2030-01-02")


def test_landing_directory_reads_as_a_landing_frame(spark, scratch):
    import os

    # Made-up exports written as files, one folder per shop.
    os.makedirs(f"{scratch}/s1")
    with open(f"{scratch}/s1/orders_20240101.csv", "w") as f:
        f.write('order_id,order_date,order_status,channel\n1,2024-01-01,completed,"web, app"\n')
    with open(f"{scratch}/s1/products.csv", "w") as f:
        f.write("product_id,product_name,category,price\n1,Mug,Kitchen,2.0\n")
    frame = L.read_landing_dir(spark, scratch)
    assert {r.file_name for r in frame.collect()} == {"s1/orders_20240101.csv", "s1/products.csv"}
    rows = L.parse_lines(L.order_files(frame)).collect()
    assert [(r.shop, r._source, r.file_line, r.order_id, r.channel) for r in rows] == [
        ("s1", "orders_20240101.csv", 2, "1", "web, app")]
    dims = L.read_landing_dir(spark, scratch, L.DIMENSION_GLOB)
    assert [r.file_name for r in dims.collect()] == ["s1/products.csv"]


def test_lines_do_not_carry_the_text_of_their_file(spark):
    made = spark.createDataFrame([("s/orders_20240101.csv", "order_id\n1\n2\n")], "file_name string, body string")
    rows = L.parse_lines(L.files(made))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Generate posexplode" in line and "body" not in line]
    assert [r.order_id for r in rows.orderBy("file_line").collect()] == ["1", "2"]
