"""Business analytics over the order database and the loaded warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import epoch_date
from larder.operators.links import cart_coupons
from larder.operators.sizing import dealt, fixed
from larder.plans import orders as O
from larder.plans.reports import load_ad_costs
from larder.sources.tables import Tables

TOP_PRODUCTS = 10
QUANTILE_ACCURACY = 10000
#: Pairs of items that a task counts or ranks.
PAIRS_PER_TASK = 2_000_000


def _delivered_kept(t: Tables, cols: list[str]) -> DataFrame:
    return O.kept_carts(t, cart_cols=cols).where((F.col("status") == "delivered") & F.col("date_delivered").isNotNull())


def daily_gmv_by_company(spark, root: str) -> DataFrame:
    """Delivered carts, distinct users and GMV per delivery day, company and currency."""
    t = Tables(spark, root)
    c = _delivered_kept(t, ["id", "cash_order_id", "status", "date_delivered", "shop_id", *O.AMOUNT_CART_COLS[3:]])
    c = O._amounts(c)
    shop = fixed(t.read("shop", "id", "company_name").toDF("__s_id", "company"))
    c = c.join(shop, c["shop_id"] == shop["__s_id"], "left")
    return c.groupBy(epoch_date("date_delivered").alias("day"), "company", F.col("co_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("carts"), F.count_distinct("user_id").alias("users"),
        F.sum("gmv_p").cast("decimal(18,2)").alias("gmv"))


def monthly_cohort_retention(spark, root: str) -> DataFrame:
    """Share of each first-delivery monthly cohort with a delivered cart in each later month."""
    t = Tables(spark, root)
    c = _delivered_kept(t, ["id", "cash_order_id", "status", "date_delivered"])
    um = c.select("user_id", F.trunc(epoch_date("date_delivered"), "month").alias("month")).distinct()
    cohorts = um.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    act = um.join(cohorts, "user_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    active = act.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = um.agg(F.max("month").alias("__last"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between("__last", "cohort_month").cast("int"))).alias("month_offset"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left") \
        .withColumn("active_users", F.coalesce("active_users", F.lit(0)).cast("long"))
    return out.select("cohort_month", F.col("month_offset").cast("int"), F.col("cohort_size").cast("long"),
                      "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def shopper_rating_summary(spark, root: str) -> DataFrame:
    b = Tables(spark, root).read("shopper_bill", "shopper_id", "rating").where(F.col("shopper_id").isNotNull())
    rated = F.count("rating")
    return b.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("bills"), rated.alias("rated"), F.avg("rating").alias("avg_rating"),
        F.when(rated > 0, F.count_if(F.col("rating") == 5) / rated).alias("five_star_share"))


def top_products_per_shop(spark, root: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` catalogue items with the most units sold in delivered carts, per shop."""
    t = Tables(spark, root)
    carts = t.read("cart", "id", "status", "shop_id").where((F.col("status") == "delivered") & F.col("shop_id").isNotNull()) \
        .select(F.col("id").alias("__c"), "shop_id")
    items = t.read("cart_product", "cart_id", "product_shop_id", "quantity").where("cart_id is not null")
    items = dealt(items, items.count(), "cart_id")
    j = items.join(carts, items["cart_id"] == carts["__c"])
    per = j.groupBy("shop_id", "product_shop_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), F.count_distinct("cart_id").alias("carts"))
    w = Window.partitionBy("shop_id").orderBy(F.col("units").desc(), F.col("product_shop_id").asc_nulls_last())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("shop_id", F.col("rank").cast("int"), "product_shop_id", "units", "carts")


def ad_cost_per_delivered_order(spark, root: str) -> DataFrame:
    """Per day: ad cost of both feeds, delivered carts and cost per delivered cart."""
    t = Tables(spark, root)
    cost = load_ad_costs(spark, root).groupBy(F.col("campaign_date").alias("day")) \
        .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(18,2)").alias("cost"))
    carts = _delivered_kept(t, ["id", "cash_order_id", "status", "date_delivered"]) \
        .groupBy(epoch_date("date_delivered").alias("day")).agg(F.count(F.lit(1)).alias("carts"))
    j = cost.join(carts, "day", "full")
    j = j.select("day", F.coalesce("cost", F.lit(0).cast("decimal(18,2)")).alias("cost"),
                 F.coalesce("carts", F.lit(0)).cast("long").alias("carts"))
    return j.withColumn("cost_per_cart", F.when(F.col("carts") > 0, F.col("cost").cast("double") / F.col("carts")))


def _delivered_geo(t: Tables) -> DataFrame:
    geo = O.resolve_cart_geo(t).select("cart_id", "city")
    carts = _delivered_kept(t, ["id", "cash_order_id", "status", "date_delivered"]).select(
        F.col("id").alias("cart_id"), "date_delivered", "co_finish_datetime")
    return carts.join(geo, "cart_id")


def delivery_performance_by_city(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    c = O.kept_carts(t, cart_cols=["id", "cash_order_id", "status"]).where(F.col("status") == "delivered") \
        .select(F.col("id").alias("cart_id"))
    c = c.join(O.resolve_cart_geo(t).select("cart_id", "city"), "cart_id") \
        .join(O.delivery_flags(t), "cart_id", "left") \
        .join(O.rescheduled_carts(t).withColumn("__r", F.lit(True)), "cart_id", "left")
    n = F.count(F.lit(1))
    otd_known = F.count("otd")
    return c.groupBy("city").agg(
        n.alias("carts"), (F.count_if(F.col("express")) / n).alias("express_share"),
        F.when(otd_known > 0, F.count_if(F.col("otd")) / otd_known).alias("otd_share"),
        F.count("__r").alias("rescheduled"))


def coupon_redemption_summary(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = cart_coupons(t.read("cart", "id", "coupon_ids"))
    coupon = t.read("coupon", "id", "type").toDF("coupon_id", "type")
    carts = t.read("cart", "id", "cash_order_id", "status", "date_started").toDF("__c", "__co", "status", "date_started")
    co = t.read("cash_order", "id", "user_id").toDF("__co_id", "user_id")
    j = (links.join(coupon, "coupon_id").join(carts, links["cart_id"] == carts["__c"])
         .join(co, F.col("__co") == F.col("__co_id"), "left"))
    return j.groupBy("coupon_id").agg(
        F.max("type").alias("type"), F.count_distinct("cart_id").alias("carts"),
        F.count_distinct(F.when(F.col("status") == "delivered", F.col("cart_id"))).alias("delivered_carts"),
        F.count_distinct("user_id").alias("users"), F.min("date_started").alias("first_use"),
        F.max("date_started").alias("last_use"))


def delivery_time_quantiles(spark, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of checkout-to-delivery minutes per city."""
    t = Tables(spark, root)
    c = _delivered_geo(t).where(F.col("co_finish_datetime").isNotNull())
    c = c.withColumn("minutes", (F.col("date_delivered") - F.col("co_finish_datetime")).cast("double") / 60.0)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    g = c.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return g.select("city", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def product_companions(spark, root: str, keep: int = 10, per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each catalogue item the ``keep`` items that most often are in the same delivered cart.

    There are far more pairs than items, so pairs are counted and ranked by as many tasks as their number asks for,
    each with about ``per_task`` of them."""
    t = Tables(spark, root)
    delivered = t.read("cart", "id", "status").where("status = 'delivered'").select(F.col("id").alias("cart_id"))
    lines = t.read("cart_product", "cart_id", "product_shop_id").where("cart_id is not null and product_shop_id is not null")
    items = dealt(lines, lines.count(), "cart_id").join(delivered, "cart_id", "left_semi").distinct()
    most = items.groupBy("cart_id").agg(F.count("*").alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0)).cast("long")).first()[0]
    pairs = items.toDF("cart_id", "a").join(items.toDF("cart_id", "b"), "cart_id").where("a < b").select("a", "b")
    pairs = dealt(pairs, most, ["a", "b"], per_task).groupBy("a", "b").agg(F.count("*").alias("carts"))
    names = ["product_shop_id", "companion_id"]
    both = pairs.select("carts", F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(order, names)]) for order in ("ab", "ba")])))
    best = Window.partitionBy("product_shop_id").orderBy(F.desc("carts"), "companion_id")
    top = dealt(both, most, "product_shop_id", per_task).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    sizes = items.groupBy("product_shop_id").agg(F.count("*").alias("n"))
    total = items.agg(F.count_distinct("cart_id").alias("total"))
    return top.join(sizes, "product_shop_id").join(sizes.toDF("companion_id", "m"), "companion_id").crossJoin(total) \
        .select("product_shop_id", "rank", "companion_id", "carts", (F.col("carts") / F.col("n")).alias("confidence"),
                (F.col("carts") * F.col("total") / (F.col("n") * F.col("m"))).alias("lift"))
