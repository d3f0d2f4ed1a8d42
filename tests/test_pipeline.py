"""Batch ETL and daily pipeline: errors, windows, reruns and emptied days."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from orderlake.sinks import files as S
from orderlake.sources import tables as T

LANDING = "file_name string, body string, modified_at timestamp_ntz"
WHEN = dt.datetime(2024, 1, 2, 1, 0)
PRODUCTS = "product_id,product_name,category,price\n1,Mug,Kitchen,19.99\n2,Lamp,Home,79.99\n1,Mug again,Other,1.0\n"
INVENTORY = "product_id,warehouse_id,stock_on_hand,last_restock_date\n1,W1,70,2024-01-01\n1,W2,5,2024-01-01\n"
ORDERS_1 = ("order_id,order_date,product_id,qty,unit_price,user_id,order_status\n"
            "1,2024-01-01 10:00:00,1,2,19.99,7,completed\n2,2024-01-01,2,1,79.99,8,cancelled\n"
            "3,2024-01-01 23:59:59.999999,9,1,5.0,8,Completed\n")
ORDERS_2 = ("order_id,order_date,user_id,order_status,product_id,qty,unit_price,order_total\n"
            "4,2024-01-02,9,completed,2,1,79.99,999\n")


def landing(spark, files):
    return spark.createDataFrame([(k, v, WHEN) for k, v in files.items()], LANDING)


def shop_files(shop="s1", **extra):
    files = {f"{shop}/products.csv": PRODUCTS, f"{shop}/inventory.csv": INVENTORY,
             f"{shop}/orders_20240101.csv": ORDERS_1, f"{shop}/orders_20240102.csv": ORDERS_2}
    files.update({f"{shop}/{k}": v for k, v in extra.items()})
    return files


def test_summary_folders_are_made_by_several_tasks(spark, scratch):
    days = spark.range(60).selectExpr("cast(date_add(date'2025-01-01', cast(id as int)) as string) AS date", "id AS total_orders")
    S.write_json_records(days, f"{scratch}/summary")
    S.blank_folders(days.select(F.col("date").alias("day")), f"{scratch}/blank")
    for folder, kind in (("summary", "json"), ("blank", "txt")):
        files = glob.glob(f"{scratch}/{folder}/day=*/part-*.{kind}")
        assert len(files) == 60 and len({f.split("/part-")[1][:5] for f in files}) > 1
