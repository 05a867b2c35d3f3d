"""Link tables folded into list columns of the order database, unfolded as relations.

``cart.coupon_ids`` holds cart-coupon links, ``cart.problem_types`` audit e-mails,
``cart_product.incident_ids`` product incidents and ``cart.reassignments`` slot moves.
Each element is one link row; ``explode`` (not ``explode_outer``) drops carts without links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cart_coupons(cart: DataFrame) -> DataFrame:
    return cart.select(F.col("id").alias("cart_id"), F.explode("coupon_ids").alias("coupon_id"))


def reassignments(cart: DataFrame) -> DataFrame:
    return cart.select(F.col("id").alias("cart_id"), F.inline("reassignments"))
