"""Typed contracts of the three input tables and the canonical output layout.

A contract is an ordered list of ``(column, kind)`` pairs.  ``kind`` is one of
``int`` (64-bit integer), ``float`` (double), ``timestamp`` (zone-less
timestamp) or ``text``.  Listed columns must exist; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column contracts, in contract order.
PRODUCTS_CONTRACT: list[tuple[str, str]] = [
    ("product_id", "int"),
    ("product_name", "text"),
    ("category", "text"),
    ("price", "float"),
]

INVENTORY_CONTRACT: list[tuple[str, str]] = [
    ("product_id", "int"),
    ("warehouse_id", "text"),
    ("stock_on_hand", "int"),
    ("last_restock_date", "timestamp"),
]

ORDERS_CONTRACT: list[tuple[str, str]] = [
    ("order_id", "int"),
    ("order_date", "timestamp"),
    ("user_id", "int"),
    ("product_id", "int"),
    ("qty", "int"),
    ("unit_price", "float"),
    ("order_status", "text"),
]

CONTRACTS: dict[str, list[tuple[str, str]]] = {
    "products": PRODUCTS_CONTRACT,
    "inventory": INVENTORY_CONTRACT,
    "orders": ORDERS_CONTRACT,
}

SPARK_TYPES: dict[str, T.DataType] = {
    "int": T.LongType(),
    "float": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
    "text": T.StringType(),
}

# Canonical column order of enriched order rows; other columns follow.
ENRICHED_ORDER: list[str] = [
    "order_id",
    "order_date",
    "user_id",
    "order_status",
    "product_id",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "order_total",
    "stock_on_hand",
]

# Column order of a stored day table (the daily pipeline's output).
DAY_TABLE_COLUMNS: list[str] = [
    "order_id",
    "order_date",
    "user_id",
    "order_status",
    "product_id",
    "qty",
    "unit_price",
    "order_total",
    "product_name",
    "category",
    "price",
    "stock_on_hand",
]

# Header columns of the raw order exports, in the order the main export uses.
ORDER_FILE_COLUMNS: list[str] = [
    "order_id",
    "order_date",
    "user_id",
    "order_status",
    "product_id",
    "qty",
    "unit_price",
    "order_total",
]


def contract_schema(contract: list[tuple[str, str]]) -> T.StructType:
    """The Spark schema a contract's columns take after validation."""
    return T.StructType([T.StructField(c, SPARK_TYPES[k], True) for c, k in contract])
