"""Referral network: personal coupons link the coupon owner to the users whose orders used them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.graph import bfs_depth, connected_components
from larder.operators.links import cart_coupons
from larder.sources.tables import Tables


def referral_edges(t: Tables) -> DataFrame:
    """Distinct (owner, referred) pairs over every cart that used the owner's personal coupon."""
    links = cart_coupons(t.read("cart", "id", "coupon_ids"))
    coupons = t.read("coupon", "id", "user_id", "type").where((F.col("type") == "person") & F.col("user_id").isNotNull()) \
        .select(F.col("id").alias("coupon_id"), F.col("user_id").alias("owner"))
    carts = t.read("cart", "id", "cash_order_id").toDF("cart_id", "__co")
    co = t.read("cash_order", "id", "user_id").toDF("__co_id", "referred")
    j = links.join(coupons, "coupon_id").join(carts, "cart_id").join(co, F.col("__co") == F.col("__co_id"))
    return j.where(F.col("referred").isNotNull() & (F.col("referred") != F.col("owner"))) \
        .select("owner", "referred").distinct()


def referral_components(spark, root: str) -> DataFrame:
    """Users connected through referrals, labelled by the smallest user id of their group."""
    edges = referral_edges(Tables(spark, root))
    cc = connected_components(edges, "owner", "referred")
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                                               "component_size")


def referral_depth(spark, root: str) -> DataFrame:
    """Referral steps from the nearest user nobody referred; null for users only on cycles."""
    edges = referral_edges(Tables(spark, root))
    nodes = edges.select(F.col("owner").alias("node")).unionByName(edges.select(F.col("referred").alias("node"))).distinct()
    roots = nodes.join(edges.select(F.col("referred").alias("node")), "node", "left_anti")
    depth = bfs_depth(edges, roots, "owner", "referred")
    return nodes.join(depth, "node", "left").select(F.col("node").alias("user_id"), F.col("depth").cast("int"))
