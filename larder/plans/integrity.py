"""Audit of the references between the operational tables."""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from larder.sources.tables import Tables

# Column that holds ids, and the table they belong to.
REFERENCES = {
    "app_user.postalcode_id": "postcode",
    "cart.cash_order_id": "cash_order",
    "cart.coupon_ids": "coupon",
    "cart.delivery_postalcode_id": "postcode",
    "cart.reassignments.new_shopper_timeslot_id": "shopper_timeslot",
    "cart.reassignments.previous_shopper_timeslot_id": "shopper_timeslot",
    "cart.shop_id": "shop",
    "cart.shopper_timeslot_id": "shopper_timeslot",
    "cart_product.cart_id": "cart",
    "cart_product.product_shop_id": "product_listing",
    "cash_order.user_id": "app_user",
    "coupon.user_id": "app_user",
    "product_listing.shop_id": "shop",
    "shop.postalcode_ids": "postcode",
    "shopper_bill.cart_id": "cart",
}


def referenced_ids(t: Tables, table: str, references: list[str]) -> DataFrame:
    """``reference`` and ``id`` for every value of the table's references, in one scan. A list has one
    value for each element, and none if it is empty or null."""
    columns = [r.removeprefix(f"{table}.") for r in references]
    rows = t.read(table, *dict.fromkeys(c.split(".")[0] for c in columns))

    def values(reference: str, column: str) -> Column:
        is_list = isinstance(rows.select(column).schema[0].dataType, ArrayType)
        ids = F.coalesce(F.col(column), F.array().cast("array<bigint>")) if is_list else F.array(column)
        return F.transform(ids, lambda x: F.struct(F.lit(reference).alias("reference"), x.cast("long").alias("id")))

    return rows.select(F.inline(F.concat(*map(values, references, columns))))


def reference_integrity_audit(spark, root: str) -> DataFrame:
    """How many values of each reference are null or name a row that does not exist. Values are
    counted before they are looked up, so a very common one is a single row of the join."""
    t = Tables(spark, root)
    values = [referenced_ids(t, table, list(names)) for table, names in groupby(REFERENCES, lambda r: r.split(".")[0])]
    targets = [t.read(name, "id").distinct().select(F.lit(name).alias("target"), "id", F.lit(True).alias("exists")) for name in sorted(set(REFERENCES.values()))]
    names = spark.createDataFrame(list(REFERENCES.items()), "reference string, target string")
    counts = reduce(DataFrame.unionByName, values).groupBy("reference", "id").agg(F.count("*").alias("n")).join(names, "reference")
    lost = F.col("id").isNotNull() & F.col("exists").isNull()
    found = counts.join(reduce(DataFrame.unionByName, targets), ["target", "id"], "left").groupBy("reference").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(lost, F.col("n"))).alias("dangling"), F.count_if(lost).alias("dangling_ids"))
    return names.join(found, "reference", "left").na.fill(0)
