"""Branch shops: each one's exports are loaded apart, and failures are told."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.jobs import publish as PJ
from orderlake.sources import tables as T

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def number(text) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def shops(spark, small) -> dict[str, dict[str, list[dict]]]:
    """Per shop and base name, the rows of each export, read by Python."""
    found = defaultdict(dict)
    for row in T.shop_exports(spark, small).collect():
        shop, base = row.file_name.split("/")
        rows = [{k: None if v in TOKENS else v for k, v in r.items()} for r in csv.DictReader(io.StringIO(row.body))]
        found[shop][base] = rows
    return found


def test_summaries_per_shop_and_day(spark, small, shops):
    want = {}
    for shop, files in shops.items():
        catalogue = files.get("products.csv", files.get("Products.csv"))
        stock = files.get("inventory.csv", files.get("Inventory.csv"))
        if catalogue is None or stock is None:
            continue
        for base, rows in files.items():
            if not (base.startswith("orders_") and len(base) == 19 and base[7:15].isdigit() and base[7:15] <= "20251231"):
                continue
            done = [r for r in rows if (r["order_status"] or "").lower() == "completed"]
            if any(r[c] is not None and number(r[c]) is None for r in done for c in ("qty", "unit_price")):
                continue
            count, revenue, categories = 0, 0.0, defaultdict(float)
            for r in done:
                same = lambda other: number(other["product_id"]) == number(r["product_id"])
                copies = max(1, sum(map(same, stock)))
                total = round((number(r["qty"]) or 0) * (number(r["unit_price"]) or 0) * 100) / 100
                for category in [p["category"] for p in catalogue if same(p)] or [None]:
                    count += copies
                    revenue += copies * total
                    if category is not None:
                        categories[category] += copies * total
            if count:
                day = f"{base[7:11]}-{base[11:13]}-{base[13:15]}"
                want[shop, day] = (count, pytest.approx(revenue, abs=0.011), pytest.approx(dict(categories)))
    got = {(r.shop, r.date): r for r in PJ.shop_daily_summary_job(spark, small).collect()}
    assert want and set(got) == set(want)
    for key, r in got.items():
        assert (r.total_orders, r.total_revenue, r.category_breakdown) == want[key], key
        assert r.top_category is None or r.category_breakdown[r.top_category] == max(r.category_breakdown.values())


def test_every_shop_tells_what_it_published_or_why_not(spark, small, shops):
    got = {r.shop: r for r in PJ.run_all_shops_job(spark, small).collect()}
    assert set(got) == set(shops)
    for shop, files in shops.items():
        r, orders = got[shop], [x for base, x in files.items() if base.startswith("orders") and base.endswith(".csv")]
        if "products.csv" not in files or "inventory.csv" not in files:
            assert (r.published, r.reason, r.failed_column) == (False, "missing input", None)
        elif not orders:
            assert (r.published, r.reason, r.failed_column) == (False, "no order files", None)
        elif "last_restock_date" not in files["inventory.csv"][0]:
            assert (r.reason, r.failed_column) == ("missing column", "inventory.last_restock_date")
        elif bad := [c for c in ("qty", "unit_price") for x in orders for o in x if o[c] is not None and number(o[c]) is None]:
            assert (r.reason, r.lines) == ("bad value", None) and r.failed_column in {f"orders.{c}" for c in bad}
        elif r.published:
            done = [o for x in orders for o in x if (o["order_status"] or "").lower() == "completed"]
            total = sum(Decimal(str(round(number(o["qty"]) * number(o["unit_price"]) * 100) / 100)) for o in done if o["qty"] and o["unit_price"])
            assert (r.lines, r.reason) == (len(done), None) and r.revenue == pytest.approx(float(total), abs=0.05)
        else:
            assert r.reason == "bad value"
    assert any(r.published for r in got.values())


def test_every_failure_is_listed(spark, scratch):
    """One shop is complete; 25 lack their catalogue and stock files.  All exports are made up."""
    orders = "order_id,order_date,user_id,order_status,product_id,qty,unit_price\n1,2025-11-01,1,completed,1,2,3.5\n"
    bodies = {f"s{n:02}/orders_20251101.csv": orders for n in range(26)}
    bodies["s00/products.csv"] = "product_id,product_name,category,price\n1,Cup,Kitchen,3.5\n"
    bodies["s00/inventory.csv"] = "product_id,warehouse_id,stock_on_hand,last_restock_date\n1,W1,5,2025-10-01\n"
    rows = [(name, body, datetime(2025, 11, 2)) for name, body in bodies.items()]
    spark.createDataFrame(rows, "file_name string, body string, modified_at timestamp_ntz").write.parquet(f"{scratch}/shop_exports.parquet")
    for job, count in ((PJ.shop_daily_summary_job, "25 failed loads"), (PJ.run_all_shops_job, "25 shops failed")):
        with pytest.warns(UserWarning, match=count) as told:
            job(spark, scratch)
        path = re.search(rf"{count}.* all listed in (\S+);", "\n".join(str(w.message) for w in told))[1]
        assert {r.shop for r in spark.read.parquet(path).collect()} == {f"s{n:02}" for n in range(1, 26)}
