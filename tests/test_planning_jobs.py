"""Demand forecasts, joint purchasing, erased buyers and live stock alerts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlake.jobs import reports as R
from orderlake.plans import purchasing
from orderlake.plans.forecast import demand_forecast
from orderlake.sinks import files as S
from orderlake.sources import tables as T

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# ---- demand


def test_forecast_beats_repeating_the_latest_units(spark):
    lines = T.order_lines(spark, data_dir("sf0.01"))
    found = demand_forecast(lines)
    last = lines.agg(F.to_date(F.max("order_date"))).first()[0]
    ordered = F.to_date("order_date")
    window = (ordered > last - dt.timedelta(56)) & (ordered <= last - dt.timedelta(28))
    before = lines.where((F.lower("order_status") == "completed") & window).groupBy("product_id").agg(F.sum("qty").alias("before"))
    errors = found.join(before, "product_id", "left").agg(
        F.sum(F.abs(F.col("units_sold") - F.col("test_forecast"))), F.sum(F.abs(F.col("units_sold") - F.coalesce("before", F.lit(0))))
    ).first()
    assert errors[0] <= 0.9 * errors[1]


# ---- joint purchasing


def group_sales_in_python(files: list[tuple[str, str]]) -> dict[str, tuple]:
    shops = defaultdict(dict)
    for name, body in files:
        shop, base = name.split("/")
        shops[shop][base] = [{k: None if v in TOKENS else v for k, v in r.items()} for r in csv.DictReader(io.StringIO(body))]
    listed, sold, units, revenue_of = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(Decimal)
    for shop, found in shops.items():
        names = {}
        for row in found.get("products.csv", found.get("Products.csv", [])):
            if row["product_id"] is not None:
                names.setdefault(row["product_id"], re.sub(r"[ \t\r\n]+", " ", (row["product_name"] or "").lower()).strip(" "))
        for name in filter(None, names.values()):
            listed[name].add(shop)
        for base, rows in found.items():
            if not re.fullmatch(r"orders_\d{8}\.csv", base) or base[7:] > "20251232":
                continue
            for row in rows:
                name = names.get(row["product_id"])
                try:
                    qty, price = Decimal(row["qty"]), Decimal(row["unit_price"])
                except (TypeError, ArithmeticError):
                    continue
                if name and (row["order_status"] or "").lower() == "completed" and qty == int(qty):
                    sold[name].add(shop)
                    units[name] += int(qty)
                    revenue_of[name] += qty * price
    return {n: (len(s), len(sold[n]), units[n], round(float(revenue_of[n]), 6)) for n, s in listed.items()}


def test_group_sales_match_plain_python(spark, small):
    files = [(r.file_name, r.body) for r in T.shop_exports(spark, small).collect()]
    with pytest.warns(UserWarning, match="files hold bad quantities or prices"):
        found = R.group_product_sales_job(spark, small).collect()
    assert {r.product: (r.listed_in, r.sold_in, r.units, round(r.revenue, 6)) for r in found} == group_sales_in_python(files)


def test_products_are_matched_by_name_over_shops(spark):
    head = "order_id,order_status,product_id,qty,unit_price\n"
    files = [
        ("a/products.csv", "product_id,product_name\n1,Red  Mug \n1,Other\n2,\n3,red mug\n"),
        ("b/Products.csv", "product_id,product_name\n7,RED\tMUG\n8,Plate\n"),
        ("a/orders_20251201.csv", head + "1,Completed,1,2.0,0.10\n1,Completed,1,2.0,0.10\n2,completed,2,1,5\n3,completed,3,1,0.20\n"),
        ("b/orders_20251201.csv", head + "1,completed,7,2.5,1\n2,cancelled,7,abc,1\n3,completed,7,NA,1\n4,completed,9,1,1\n"),
        ("b/orders_20251340.csv", head + "1,completed,8,1,1\n"),
    ]
    exports = spark.createDataFrame([(n, b, day("2025-12-02")) for n, b in files], "file_name string, body string, modified_at timestamp_ntz")
    by_file = purchasing.product_sales_by_file(exports)
    found = {r.product: tuple(r)[1:] for r in purchasing.group_product_sales(exports, by_file).collect()}
    assert found == {"red mug": (2, 1, 5, 0.6), "plate": (1, 0, 0, 0.0)}
    with pytest.warns(UserWarning, match="b/orders_20251201.csv"):
        assert [tuple(r) for r in purchasing.warn_of_bad_files(by_file).collect()] == [("b", "orders_20251201.csv", 2)]


# ---- erased buyers

ERASURE_ROWS = [
    (day("2024-01-05"), 1, 1, 1, "completed"), (day("2024-01-05"), 1, 1, 1, "completed"), (None, 1, 2, 1, None),
    (day("2024-01-09"), 2, 1, 1, "completed"), (day("2025-01-31T09:00"), 2, 1, 1, "cancelled"),
    (day("2024-02-01T23:00"), 3, 1, 1, None), (day("2024-01-31T23:59"), 4, 1, 1, None), (None, 5, 1, 1, None),
    (day("2025-01-31T10:00"), None, 1, 1, "completed"),
]


def stored_buyers(spark, root: str) -> set:
    """Every buyer number in any data file under the store, in use or not."""
    return {r[0] for r in spark.read.option("recursiveFileLookup", True).schema("user_id long").parquet(f"{root}/lines").collect()} - {None}


# ---- live stock alerts
