"""Ready-to-run jobs over the test tables, held against values worked out by Python."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import pytest

from orderlake.jobs import landing as LJ
from orderlake.jobs import publish as PJ
from orderlake.jobs import reports as R

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def table(folder: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


@pytest.fixture(scope="module")
def exports(small) -> dict[tuple[str, str], list[dict]]:
    """The data lines of every landed export, by shop and base name."""
    found = {}
    for row in table(small, "landing_files"):
        shop, base = row["file_name"].split("/")
        lines = csv.DictReader(io.StringIO(row["body"]))
        found[shop, base] = [{k: None if v in TOKENS else v for k, v in line.items()} | {"line": n} for n, line in enumerate(lines, 2)]
    return found


def test_low_stock_pairs_stock_rows_with_catalogue_rows(spark, odd):
    catalogue, want = table(odd, "products"), Counter()
    for held in table(odd, "inventory"):
        if held["stock_on_hand"] is not None and held["stock_on_hand"] < 100:
            want.update((p["product_id"], p["product_name"], p["category"], held["stock_on_hand"]) for p in catalogue if p["product_id"] == held["product_id"] is not None)
    got = R.low_stock_job(spark, odd).collect()
    assert Counter(map(tuple, got)) == want and len(want) > 20
    assert [r.stock_on_hand for r in got] == sorted(r.stock_on_hand for r in got)


def test_source_lineage_counts_each_files_lines(spark, small, exports):
    want = {key: len(lines) for key, lines in exports.items() if key[1].startswith("orders") and key[1].endswith(".csv") and lines}
    assert {(r.shop, r._source): r.lines for r in LJ.source_lineage_job(spark, small).collect()} == want


def test_scan_day_reads_every_line_of_one_file(spark, small, exports):
    lines = exports["shop0000", "orders_20251201.csv"]
    columns = ["order_id", "order_date", "user_id", "order_status", "product_id", "qty", "unit_price", "order_total", "channel"]
    got = LJ.scan_day_job(spark, small, "2025-12-01")
    assert sorted((r.file_line, *(r[c] for c in columns)) for r in got.collect()) == [(x["line"], *(x.get(c) for c in columns)) for x in lines]
    assert LJ.scan_day_job(spark, small, "2025-12-25").count() == 0


def test_dimensions_are_appended_as_they_are(spark, small, exports):
    want = Counter((s, x["line"], x["product_id"], x["product_name"]) for (s, base), lines in exports.items() if base.lower() == "products.csv" for x in lines)
    assert Counter((r.shop, r.file_line, r.product_id, r.product_name) for r in PJ.load_dimensions_job(spark, small).collect()) == want


def test_the_window_extract_has_all_completed_lines_of_its_days(spark, small, exports):
    days = {f"orders_202511{d:02}.csv" for d in range(1, 8)}
    kept = [x for (_, base), lines in exports.items() if base in days for x in lines]
    kept += [x for (_, base), lines in exports.items() if base == "orders_extra.csv" for x in lines]
    done = [x for x in kept if (x["order_status"] or "").lower() == "completed" and "2025-11-01" <= (x["order_date"] or "")[:10] <= "2025-11-07"]
    got = PJ.write_window_extract_job(spark, small, "2025-11-01", "2025-11-07").collect()
    assert [tuple(r) for r in got] == [("shop0000", "orders_20251101_to_20251107.parquet", len(done))]


@pytest.mark.parametrize("mode, copies", [("append", 2), ("replace", 1), ("fail", 1)])
def test_table_modes(spark, small, mode, copies):
    lines = Counter()
    for row in table(small, "order_lines"):
        lines[row["order_id"], row["product_id"], row["qty"], row["order_status"], row["source_file"]] += copies
    got = PJ.write_table_job(spark, small, mode).select("order_id", "product_id", "qty", "order_status", "source_file").collect()
    assert Counter(map(tuple, got)) == lines


def test_stored_days_are_read_back_by_sql(spark, small):
    stock, catalogue = (Counter(r["product_id"] for r in table(small, name)) for name in ("inventory", "products"))
    want = Counter()
    for line in table(small, "order_lines"):
        if (line["order_status"] or "").lower() == "completed":
            day = line["source_file"][7:15]
            want[day, line["order_id"], line["product_id"]] += max(1, stock[line["product_id"]]) * max(1, catalogue[line["product_id"]])
    got = Counter((f"{r.run_date:%Y%m%d}", r.order_id, r.product_id) for r in PJ.scan_table_job(spark, small).collect())
    assert got == want
