"""Sales of each product over all shops, for joint purchasing.

Every shop numbers its products its own way, so products are matched by name.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import strict
from orderlake.functions.money import exact_amount, money_sum
from orderlake.functions.status import completed_flag
from orderlake.operators.dedupe import keep_first
from orderlake.session import stored
from orderlake.sources import exports as X
from orderlake.sources import landing as L


def common_name(name: Column) -> Column:
    """A product name as all shops share it: lower case, with single spaces; null if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))
    return F.when(spaced != "", spaced)


def _product_key(product_id: Column) -> Column:
    """A product number read from text, so that ``7`` and ``7.0`` agree; other text stays as it is."""
    return F.coalesce(strict("int", product_id)[0].cast("string"), product_id)


def product_sales_by_file(exports: DataFrame) -> DataFrame:
    """Completed sales per shop, daily file and product, with the number of the file's lines that hold a bad value.

    A line whose quantity isn't a whole number or whose price isn't a number is no
    sale.  A missing value is not a bad one.
    """
    lines = L.parse_lines(X.daily_files(exports), ["product_id", "qty", "unit_price", "order_status"])
    (qty, qty_ok), (price, price_ok) = strict("int", "qty"), strict("float", "unit_price")
    typed = lines.select(
        "shop", "_source", _product_key(F.col("product_id")).alias("product_id"), qty.alias("qty"), price.alias("unit_price"),
        completed_flag("order_status").alias("completed"), (~(qty_ok & price_ok)).alias("bad"),
    )
    sold = F.col("completed") & F.col("qty").isNotNull() & F.col("unit_price").isNotNull()
    return typed.groupBy("shop", "_source", "product_id").agg(
        F.count_if(sold).alias("sales"), F.sum(F.when(sold, F.col("qty"))).alias("units"),
        money_sum(F.when(sold, exact_amount())).alias("amount"), F.count_if("bad").alias("bad_lines"),
    )


def group_product_sales(exports: DataFrame, sales_by_file: DataFrame) -> DataFrame:
    """Per product name: how many shops list it, how many sold it, and units and revenue over all shops.

    A shop's catalogue is the first row of each product number.  Sales are summed
    per shop and product before they meet it, so a shop or product with a large
    share of all lines is one row there.
    """
    catalogue = L.parse_lines(L.dimension_file(exports, L.PRODUCTS_FILES), ["product_id", "product_name"])
    rows = catalogue.where("product_id is not null").withColumn("product_id", _product_key(F.col("product_id")))
    listed = (
        keep_first(rows, ["shop", "product_id"], "file_line")
        .select("shop", "product_id", common_name(F.col("product_name")).alias("product")).where("product is not null")
    )
    sales = sales_by_file.where("sales > 0").groupBy("shop", "product_id").agg(F.sum("units").alias("units"), money_sum(F.col("amount")).alias("amount"))
    per_shop = (
        listed.join(sales.withColumn("sold", F.lit(True)), ["shop", "product_id"], "left")
        .groupBy("product", "shop").agg(F.count("sold").alias("sold"), F.sum("units").alias("units"), money_sum(F.col("amount")).alias("amount"))
    )
    return per_shop.groupBy("product").agg(
        F.count("*").alias("listed_in"), F.count_if(F.col("sold") > 0).alias("sold_in"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def warn_of_bad_files(sales_by_file: DataFrame) -> DataFrame:
    """The files that hold bad values, with the number of such lines; a warning names the first and the table that lists all."""
    bad = sales_by_file.groupBy("shop", F.col("_source").alias("file")).agg(F.sum("bad_lines").alias("bad_lines")).where("bad_lines > 0")
    bad = stored(bad, "files-with-bad-values")
    total = bad.count()
    if total:
        first = "; ".join(f"{r.shop}/{r.file}" for r in bad.orderBy("shop", "file").limit(20).collect())
        table = bad.inputFiles()[0].rsplit("/", 1)[0]
        warnings.warn(f"{total} files hold bad quantities or prices, all listed in {table}; the first: {first}", stacklevel=3)
    return bad
