"""Order and customer metrics over the operational order database.

Every function takes a :class:`~larder.sources.tables.Tables` handle (or a Spark session and the
folder of tables) and returns a lazy DataFrame. Joins to the fixed-size postcode and shop tables
are broadcast; everything else is left to the planner with adaptive execution, which splits the
hot keys (one corporate account, one very popular catalogue item) at runtime.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalize_postcode, picture_url
from larder.functions.time import epoch_date, hour_floor, midnight, to_epoch
from larder.operators.links import cart_coupons, reassignments
from larder.operators.ranking import desc_nulls_first_key
from larder.operators.sizing import dealt, fixed
from larder.operators.skew import split_join
from larder.session import resolve_as_of, shared_dir
from larder.sources.tables import Tables

# Problem types of audit e-mails that count as an incident (exact, case-sensitive).
INCIDENT_TYPES = ("cold_chain_break", "item_damaged", "item_lost_but_paid", "item_missed_but_charged",
                  "late", "late_delivery", "no_call", "wrong_item")
# Countries dropped from the city-to-country lookup (exact text).
CITY_COUNTRY_EXCLUDED = ("Singapur", "Estados Unidos")
# Operational-area codes that name a country; 'RO' maps to the misspelt 'Romani' on purpose, so those
# postcodes are left unpadded exactly as the profile always did.
AREA_COUNTRY = {"ES": "Spain", "RO": "Romani", "HU": "Hungary"}
# Companies whose carts carry no markup.
NO_MARKUP_COMPANIES = ("Lidl", "Carrefour", "Makro")
# Base URL of product pictures in the abandoned-cart feed.
PICTURE_BASE = "https://img.example.invalid/products/"
ITEMS_PER_CART = 8


def _tables(spark_or_t, root=None) -> Tables:
    return spark_or_t if isinstance(spark_or_t, Tables) else Tables(spark_or_t, root)


# ---- bases ---------------------------------------------------------------------------------

def carts_with_orders(spark, root: str | None = None, *, cart_cols=None, require_user: bool = True, non_deleted: bool = True,
                      user_cols: dict | None = None) -> DataFrame:
    """Carts joined to their cash order (inner) and, optionally, to an existing user (inner).

    Adds ``user_id`` and the order columns prefixed ``co_``. ``non_deleted`` keeps status not
    'deleted' (a null status is dropped too).
    """
    t = _tables(spark, root)
    cart = t.read("cart") if cart_cols is None else t.read("cart", *cart_cols)
    if non_deleted:
        cart = cart.where(F.col("status") != "deleted")
    co = t.read("cash_order").select(
        F.col("id").alias("__co_id"), F.col("user_id"),
        F.col("delivery_price").alias("co_delivery_price"),
        F.col("delivery_price_discount").alias("co_delivery_price_discount"),
        F.col("device_method").alias("co_device_method"),
        F.col("currency").alias("co_currency"),
        F.col("finish_datetime").alias("co_finish_datetime"))
    out = cart.join(co, cart["cash_order_id"] == co["__co_id"], "inner").drop("__co_id")
    if require_user:
        extra = user_cols or {}
        users = t.read("app_user", "id", *extra).select(F.col("id").alias("user_id"),
                                                       *[F.col(c).alias(a) for c, a in extra.items()])
        out = split_join(out, users, "user_id", t.frequent_users, F.col("id"))
    return out


def kept_carts(spark, root: str | None = None, *, cart_cols=None, user_cols: dict | None = None) -> DataFrame:
    """Non-deleted carts whose cash order and order user exist: the carts every profile counts.
    ``user_cols`` maps user columns to carry to their names (the user join is there anyway)."""
    t = _tables(spark, root)
    return carts_with_orders(t, cart_cols=cart_cols, require_user=True, non_deleted=True, user_cols=user_cols)


# ---- link-table metrics --------------------------------------------------------------------

def coupon_per_cart(spark, root: str | None = None) -> DataFrame:
    """Greatest coupon code (binary order) among each cart's matched coupons."""
    t = _tables(spark, root)
    links = cart_coupons(t.read("cart", "id", "coupon_ids"))
    coupons = t.read("coupon", "id", "code")
    return (links.join(coupons, links["coupon_id"] == coupons["id"], "inner")
            .groupBy("cart_id").agg(F.max("code").alias("code")))


def city_country(spark, root: str | None = None) -> DataFrame:
    """Least mapped country per stored city; España becomes Spain and Bucharest is Romania."""
    t = _tables(spark, root)
    pc = t.read("postcode", "city", "country")
    mapped = F.when(F.col("city") == "Bucharest", F.lit("Romania")).otherwise(
        F.replace(F.col("country"), F.lit("España"), F.lit("Spain")))
    return (pc.where(F.col("city").isNotNull() & F.col("country").isNotNull()
                     & ~F.col("country").isin(*CITY_COUNTRY_EXCLUDED))
            .groupBy("city").agg(F.min(mapped).alias("country")))


def incident_flags(problem_types) -> tuple:
    """(any non-empty audit problem type, any listed incident type) of a cart's audit e-mails,
    computed on the cart row itself."""
    real = F.filter(problem_types, lambda x: x.isNotNull() & (x != ""))
    return F.size(real) > 0, F.exists(real, lambda x: x.isin(*INCIDENT_TYPES))


def cart_incidents(spark, root: str | None = None) -> DataFrame:
    """Per cart with a non-empty audit problem type: any listed incident, else only other types."""
    t = _tables(spark, root)
    cart = t.read("cart", "id", "problem_types")
    any_, listed = incident_flags(F.col("problem_types"))
    return cart.where(any_).select(F.col("id").alias("cart_id"), listed.alias("has_incidence"),
                                   (~listed).alias("has_other_incidence"))


def product_incident_carts(spark, root: str | None = None) -> DataFrame:
    """Distinct carts with a product incident on any item (the cart need not exist)."""
    t = _tables(spark, root)
    return (t.read("cart_product", "cart_id", "incident_ids")
            .where(F.size("incident_ids") > 0).select("cart_id").distinct())


def rescheduled_carts(spark, root: str | None = None) -> DataFrame:
    """Carts moved to a slot whose start differs from the previous slot's start."""
    t = _tables(spark, root)
    r = reassignments(t.read("cart", "id", "reassignments"))
    prev = t.read("shopper_timeslot", "id", "start_datetime").toDF("__p_id", "__p_start")
    new = t.read("shopper_timeslot", "id", "start_datetime").toDF("__n_id", "__n_start")
    j = (r.join(prev, r["previous_shopper_timeslot_id"] == prev["__p_id"], "inner")
         .join(new, r["new_shopper_timeslot_id"] == new["__n_id"], "inner"))
    return j.where(F.col("__p_start") != F.col("__n_start")).select("cart_id").distinct()


def recent_referrers(spark, root: str | None = None, *, as_of=None) -> DataFrame:
    """Per owner of a personal coupon: date of the latest delivered cart of another user that used
    it, since midnight seven days before as_of."""
    t = _tables(spark, root)
    as_of = resolve_as_of(t.spark, as_of)
    since = to_epoch(midnight(as_of) - timedelta(days=7))
    carts = carts_with_orders(t, cart_cols=["id", "cash_order_id", "status", "date_delivered", "coupon_ids"],
                              require_user=False, non_deleted=False) \
        .where((F.col("status") == "delivered") & (F.col("date_delivered") >= since) & (F.size("coupon_ids") > 0))
    used = carts.select("user_id", "date_delivered", F.explode("coupon_ids").alias("coupon_id"))
    coupons = (t.read("coupon", "id", "user_id", "type").where(F.col("type") == "person")
               .select(F.col("id").alias("coupon_id"), F.col("user_id").alias("owner_id")))
    owners = t.read("app_user", "id").withColumnRenamed("id", "owner_id")
    return (used.join(coupons, "coupon_id").where(F.col("user_id") != F.col("owner_id"))
            .groupBy("owner_id").agg(epoch_date(F.max("date_delivered")).alias("date_mgm"))
            .join(owners, "owner_id", "left_semi").withColumnRenamed("owner_id", "user_id"))


def rated_bills(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    bills = t.read("shopper_bill", "id", "cart_id", "rating", "date").where(F.col("rating").isNotNull())
    carts = carts_with_orders(t, cart_cols=["id", "cash_order_id"], require_user=False, non_deleted=False) \
        .select(F.col("id").alias("__cart"), "user_id")
    return bills.join(carts, bills["cart_id"] == carts["__cart"]).drop("__cart")


def top_rated_users(spark, root: str | None = None) -> DataFrame:
    """Users whose most recent rated bill (date desc nulls first, then id desc) has rating 5."""
    t = _tables(spark, root)
    b = rated_bills(t)
    key = desc_nulls_first_key(b, "date", "id")
    agg = b.groupBy("user_id").agg(
        F.max(F.struct(key.alias("k"), F.col("rating").alias("r"))).alias("top"),
        F.max("date").alias("__maxdate"))
    return (agg.where(F.col("top.r") == 5)
            .select("user_id", epoch_date("__maxdate").alias("date_last_rating")))


def serviceable_postcodes(spark, root: str | None = None) -> DataFrame:
    """Distinct raw postcode values served by at least one active shop."""
    t = _tables(spark, root)
    shops = t.read("shop", "is_active", "postalcode_ids").where(F.col("is_active") == 1) \
        .select(F.explode("postalcode_ids").alias("pc_id"))
    pc = t.read("postcode", "id", "value")
    return shops.join(fixed(pc), shops["pc_id"] == pc["id"]).select(F.col("value").alias("postal_code")).distinct()


def normalize_postcodes(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    pc = t.read("postcode", "id", "value", "country")
    return pc.select("id", "value", "country", normalize_postcode("value", "country").alias("normalized"))


# ---- per-cart metrics ----------------------------------------------------------------------

def _postcode_side(spark, root: str | None = None, *, prefix: str) -> DataFrame:
    t = _tables(spark, root)
    pc = t.read("postcode", "id", "value", "city", "country", "area_name")
    return fixed(pc.select(*[F.col(c).alias(f"{prefix}_{c}") for c in pc.columns]))


def resolve_geo(df: DataFrame, t: Tables, home_col: str = "home_postalcode_id") -> DataFrame:
    """Add city, raw_postal_code, country and postal_code, preferring the delivery postcode
    (``delivery_postalcode_id``) over the user's home postcode (``home_col``)."""
    d = _postcode_side(t, prefix="d")
    h = _postcode_side(t, prefix="h")
    cc = fixed(city_country(t).select(F.col("city").alias("__cc_city"), F.col("country").alias("__cc_country")))
    j = (df.join(d, df["delivery_postalcode_id"] == d["d_id"], "left")
         .join(h, F.col(home_col) == h["h_id"], "left")
         .join(cc, F.col("d_city") == cc["__cc_city"], "left"))
    area = F.coalesce(F.col("d_area_name"), F.col("h_area_name"))
    country = F.coalesce(*[F.when(area == k, F.lit(v)) for k, v in AREA_COUNTRY.items()],
                         F.col("d_country"), F.col("__cc_country"), F.lit(""))
    raw = F.coalesce(F.col("d_value"), F.col("h_value"))
    j = j.withColumns({"city": F.when(area == "Cluj", F.lit("Bucharest")).otherwise(area),
                       "raw_postal_code": raw, "country": country,
                       "postal_code": normalize_postcode(raw, country)})
    return j.drop(*d.columns, *h.columns, *cc.columns)


def resolve_cart_geo(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    carts = kept_carts(t, cart_cols=["id", "cash_order_id", "status", "delivery_postalcode_id"],
                       user_cols={"postalcode_id": "home_postalcode_id"})
    g = resolve_geo(carts, t)
    return g.select(F.col("id").alias("cart_id"), "city", "raw_postal_code", "country", "postal_code")


def _amounts(df: DataFrame) -> DataFrame:
    delivered = F.col("status") == "delivered"
    zero = F.lit(0).cast("decimal(18,2)")
    price_p = F.when(delivered, F.coalesce("shopper_total_price", zero) + F.coalesce("co_delivery_price", zero)).otherwise(zero)
    disc_p = F.when(delivered, F.coalesce("total_price_discount", zero) + F.coalesce("co_delivery_price_discount", zero)).otherwise(zero)
    goods = F.coalesce("shopper_total_price", "total_price", zero)
    price_e = goods + F.col("co_delivery_price")
    disc_e = F.coalesce("total_price_discount", zero) + F.col("co_delivery_price_discount")
    m = "decimal(18,2)"
    return df.withColumns({
        "price_p": price_p.cast(m), "discount_p": disc_p.cast(m),
        "gmv_p": (price_p.cast(m) - disc_p.cast(m)).cast(m),
        "price_e": price_e.cast(m), "discount_e": disc_e.cast(m),
        "gmv_e": (goods + F.col("co_delivery_price") - F.coalesce("total_price_discount", zero)
                  - F.col("co_delivery_price_discount")).cast(m)})


AMOUNT_CART_COLS = ["id", "cash_order_id", "status", "shopper_total_price", "total_price", "total_price_discount"]


def cart_amounts(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    carts = carts_with_orders(t, cart_cols=AMOUNT_CART_COLS, require_user=False, non_deleted=False)
    return _amounts(carts).select(F.col("id").alias("cart_id"), "price_p", "discount_p", "gmv_p",
                                  "price_e", "discount_e", "gmv_e")


def _slot(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return t.read("shopper_timeslot", "id", "shopper_id", "start_datetime", "finish_datetime") \
        .toDF("__slot_id", "slot_shopper_id", "slot_start", "slot_finish")


def _delivery_flags(df: DataFrame) -> DataFrame:
    delivered = F.col("status") == "delivered"
    lead_hours = (F.floor(F.col("slot_start") / 3600) - F.floor(F.col("co_finish_datetime") / 3600))
    express = F.when(delivered, lead_hours <= 2).otherwise(F.lit(False))
    return df.withColumns({"express": express, "otd": F.col("date_delivered") < F.col("slot_finish")})


def delivery_flags(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    carts = carts_with_orders(t, cart_cols=["id", "cash_order_id", "status", "shopper_timeslot_id", "date_delivered"],
                              require_user=False, non_deleted=True)
    slot = _slot(t)
    j = carts.join(slot, carts["shopper_timeslot_id"] == slot["__slot_id"], "left")
    return _delivery_flags(j).select(F.col("id").alias("cart_id"), "express", "otd")


def rating_of_assigned_shopper(spark, root: str | None = None) -> DataFrame:
    """Bills of each cart by the shopper of its assigned slot; one row per matching bill."""
    t = _tables(spark, root)
    carts = t.read("cart", "id", "shopper_timeslot_id")
    slot = _slot(t)
    bills = t.read("shopper_bill", "id", "cart_id", "shopper_id", "rating") \
        .toDF("bill_id", "__b_cart", "__b_shopper", "rating")
    j = (carts.join(slot, carts["shopper_timeslot_id"] == slot["__slot_id"], "left")
         .join(bills, (F.col("id") == F.col("__b_cart")) & (F.col("slot_shopper_id") == F.col("__b_shopper")), "left"))
    return j.select(F.col("id").alias("cart_id"), "bill_id", "rating")


def days_without_order(spark, root: str | None = None, *, as_of=None) -> DataFrame:
    """Days from the last delivery (any kept cart) to as_of; 999 when never or over 100."""
    t = _tables(spark, root)
    as_of = resolve_as_of(t.spark, as_of)
    last = kept_carts(t, cart_cols=["id", "cash_order_id", "status", "date_delivered"]) \
        .groupBy("user_id").agg(F.max("date_delivered").alias("__last"))
    users = t.read("app_user", "id")
    j = users.join(last, users["id"] == last["user_id"], "left")
    return j.select(F.col("id").alias("user_id"),
                    days_without(F.col("__last"), as_of).alias("days_without_ors"))


def days_without(last_epoch, as_of) -> F.Column:
    days = F.datediff(F.lit(as_of.date()), epoch_date(last_epoch))
    return F.when(last_epoch.isNull() | (days > 100), F.lit(999)).otherwise(days).cast("int")


# ---- abandoned carts -----------------------------------------------------------------------

def abandoned_cart_items(spark, root: str | None = None, *, as_of=None, picture_base: str = PICTURE_BASE,
                         only: DataFrame | None = None) -> DataFrame:
    """For carts updated since midnight ten days before as_of: the eight most recently changed
    pictured items spread into columns, and the count of all pictured items. ``only`` has the ids of
    the carts to return, if not all are wanted."""
    t = _tables(spark, root)
    as_of = resolve_as_of(t.spark, as_of)
    since = to_epoch(midnight(as_of) - timedelta(days=10))
    carts = t.read("cart", "id", "last_update").where(F.col("last_update") >= since).select(F.col("id").alias("__c"))
    if only is not None:
        carts = carts.join(only.toDF("__only"), F.col("__c") == F.col("__only"), "left_semi")
    # One very popular item skews this join; adaptive execution broadcasts the catalogue or splits it. Carts and catalogue are
    # hashed, as a merge join would sort the items, with tasks that grow with their number.
    listing = t.read("product_listing", "id", "name", "picture").where(F.col("picture").isNotNull()).toDF("__pl_id", "name", "__pic")
    items = t.read("cart_product", "id", "cart_id", "product_shop_id", "total_price", "quantity", "date_changed") \
        .where("cart_id is not null")
    rows = items.count()
    items = items.join(carts.hint("shuffle_hash"), F.col("cart_id") == F.col("__c"), "left_semi")
    items = dealt(items.join(listing.hint("shuffle_hash"), F.col("product_shop_id") == F.col("__pl_id")), rows, "cart_id") \
        .withColumn("picture", picture_url(picture_base, F.col("__pic")))
    from pyspark.sql import Window
    w = Window.partitionBy("cart_id").orderBy(F.col("date_changed").desc_nulls_first(), F.col("id").desc())
    wc = Window.partitionBy("cart_id")
    numbered = items.withColumn("__n", F.row_number().over(w)).withColumn("__cnt", F.count(F.lit(1)).over(wc))
    numbered = numbered.where(F.col("__n") <= ITEMS_PER_CART)
    aggs = []
    for i in range(1, ITEMS_PER_CART + 1):
        hit = F.col("__n") == i
        aggs += [F.max(F.when(hit, F.col("name"))).alias(f"name_{i}"),
                 F.max(F.when(hit, F.col("picture"))).alias(f"picture_{i}"),
                 F.max(F.when(hit, F.col("total_price"))).alias(f"total_price_{i}"),
                 F.max(F.when(hit, F.col("quantity"))).alias(f"quantity_{i}")]
    aggs.append(F.max("__cnt").cast("long").alias("total_products"))
    return numbered.groupBy("cart_id").agg(*aggs)


def _latest_cart_rows(spark, root: str | None = None, *, as_of=None) -> DataFrame:
    """Per user, the rank-1 cart among carts with pictured items in the last ten days, by
    last_update, item count and cart id (descending, nulls first), without the items themselves:
    their names and pictures would fill the memory of the tasks that sort carts by user.

    The key ends in the cart id and a cart belongs to one user, so rank 1 is one cart: a grouped
    max of (key, row) picks it in one aggregation, combined map-side for users with many carts.
    """
    t = _tables(spark, root)
    items = abandoned_cart_items(t, as_of=as_of).select("cart_id", "total_products")
    carts = carts_with_orders(t, cart_cols=["id", "cash_order_id", "status", "last_update", "date_started"],
                              require_user=True, non_deleted=False).select("id", "user_id", "status", "last_update",
                                                                           "date_started")
    j = carts.join(items, carts["id"] == items["cart_id"], "inner").drop(carts["id"])
    cols = [c for c in j.columns if c != "user_id"]
    key = desc_nulls_first_key(j, "last_update", "total_products", "cart_id")
    top = j.groupBy("user_id").agg(F.max(F.struct(key.alias("__k"), *[F.col(c) for c in cols])).alias("__t"))
    return top.select("user_id", *[F.col(f"__t.{c}").alias(c) for c in cols])


def latest_cart_per_user(spark, root: str | None = None, *, as_of=None) -> DataFrame:
    """Per user, the rank-1 carts among carts with pictured items in the last ten days, by
    last_update, item count and cart id (descending, nulls first; ties kept). Any status counts,
    so a newer cart of any status hides an older started one."""
    return _latest_cart_rows(spark, root, as_of=as_of).select("user_id", "cart_id", "status", "last_update",
                                                              "total_products")


def abandoned_carts(spark, root: str | None = None, *, as_of=None, since_hours: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    as_of = resolve_as_of(t.spark, as_of)
    latest = _latest_cart_rows(t, as_of=as_of)
    cutoff = to_epoch(hour_floor(as_of - timedelta(days=2)))
    if since_hours is not None:
        cutoff = max(cutoff, to_epoch(hour_floor(as_of - timedelta(hours=since_hours))))
    # The hour floor of last_update reaches an hour-aligned cutoff exactly when last_update does.
    shared_dir(t.spark)
    rows = latest.where((F.col("status") == "started") & (F.col("last_update") >= cutoff)).checkpoint()
    items = abandoned_cart_items(t, as_of=as_of, only=rows.select("cart_id")).drop("total_products")
    rows = rows.join(items, "cart_id")
    users = t.read("app_user", "id", "email").toDF("__u", "email")
    rows = rows.join(users, rows["user_id"] == users["__u"], "left")
    cols = [F.timestamp_seconds("last_update").alias("last_update"),
            F.timestamp_seconds("date_started").alias("date_started"), "user_id", "email"]
    for i in range(1, ITEMS_PER_CART + 1):
        cols += [f"name_{i}", f"picture_{i}", f"total_price_{i}", f"quantity_{i}"]
    cols.append("total_products")
    return rows.select(*cols)


# ---- cart facts and the user rollup --------------------------------------------------------

FACT_CART_COLS = ["id", "cash_order_id", "shop_id", "delivery_postalcode_id", "shopper_timeslot_id", "status",
                  "total_price", "shopper_total_price", "total_price_discount", "last_update", "date_delivered",
                  "expected_delivering_time"]


def _last_keys(df: DataFrame) -> DataFrame:
    """Add the ordering keys of the two 'last cart' rankings (greater = ranked first):
    ``__ka`` delivered first, then slot start (missing counts 0), delivery, update and id;
    ``__kb`` expected delivery, update and id; all descending with nulls first."""
    return df.withColumns({
        "__ka": desc_nulls_first_key(df, F.col("status") == "delivered",
                                     F.coalesce(F.col("slot_start"), F.lit(0).cast("long")),
                                     "date_delivered", "last_update", "id"),
        "__kb": desc_nulls_first_key(df, "expected_delivering_time", "last_update", "id")})


def _facts_base(t: Tables) -> DataFrame:
    """Kept carts with every per-cart fact of the profile, one row per cart and matching bill."""
    carts = kept_carts(t, cart_cols=FACT_CART_COLS + ["problem_types"],
                       user_cols={"postalcode_id": "home_postalcode_id"})
    slot = _slot(t)
    bills = t.read("shopper_bill", "cart_id", "shopper_id", "rating").toDF("__b_cart", "__b_shopper", "rating")
    shop = fixed(t.read("shop", "id", "company_id", "company_name").toDF("__s_id", "company_id", "company_name"))
    coupon = coupon_per_cart(t).toDF("__cc_cart", "coupon_code")
    pinc = product_incident_carts(t).toDF("__pi_cart")
    resched = rescheduled_carts(t).toDF("__r_cart")
    j = (carts.join(coupon, F.col("id") == F.col("__cc_cart"), "left")
         .join(pinc, F.col("id") == F.col("__pi_cart"), "left")
         .join(resched, F.col("id") == F.col("__r_cart"), "left")
         .join(slot, F.col("shopper_timeslot_id") == F.col("__slot_id"), "left")
         .join(bills, (F.col("id") == F.col("__b_cart")) & (F.col("slot_shopper_id") == F.col("__b_shopper")), "left")
         .join(shop, F.col("shop_id") == F.col("__s_id"), "left"))
    j = resolve_geo(j, t)
    j = _delivery_flags(_amounts(j))
    any_problem, listed = incident_flags(F.col("problem_types"))
    j = j.withColumns({"has_incidence": listed, "has_other_incidence": any_problem & ~listed,
                       "has_product_incidence": F.col("__pi_cart").isNotNull(),
                       "has_reschedules": F.col("__r_cart").isNotNull(),
                       "ors": F.when(F.col("status") == "delivered", 1).otherwise(0)})
    return _last_keys(j)


def user_last_keys(spark, root: str | None = None) -> DataFrame:
    """Per user, the greatest keys of both 'last cart' rankings, from a narrow plan of kept carts.
    A grouped max: partial aggregation splits users with very many carts."""
    t = _tables(spark, root)
    carts = kept_carts(t, cart_cols=["id", "cash_order_id", "status", "shopper_timeslot_id", "date_delivered",
                                     "last_update", "expected_delivering_time"])
    slot = t.read("shopper_timeslot", "id", "start_datetime").toDF("__sid", "slot_start")
    c = _last_keys(carts.join(slot, carts["shopper_timeslot_id"] == slot["__sid"], "left"))
    return c.groupBy("user_id").agg(F.max("__ka").alias("__ma"), F.max("__kb").alias("__mb"))


FACT_COLUMNS = ["cart_id", "user_id", "status", "is_last", "is_last_any", "city", "country", "raw_postal_code",
                "postal_code", "ors", "date_delivered", "last_update", "price_p", "discount_p", "gmv_p", "device_method",
                "coupon_code", "rating", "company_id", "company_name", "express", "otd", "has_incidence",
                "has_other_incidence", "has_product_incidence", "has_reschedules"]


def cart_facts(spark, root: str | None = None) -> DataFrame:
    """Per kept cart: both last-cart rank-1 flags, geography, amounts, coupon, assigned-shopper
    rating, company and the express, on-time and incident flags. A cart with two bills by its
    shopper appears twice (both rows rank first), as the profile always counted it."""
    t = _tables(spark, root)
    j = split_join(_facts_base(t), user_last_keys(t), "user_id", t.frequent_users, F.col("id"))
    j = j.withColumn("is_last", F.col("__ka") == F.col("__ma")).withColumn("is_last_any", F.col("__kb") == F.col("__mb"))
    return j.select(F.col("id").alias("cart_id"), *[F.col("co_device_method").alias(c) if c == "device_method" else c
                                                    for c in FACT_COLUMNS[1:]])


def user_rollup(spark, root: str | None = None) -> DataFrame:
    """One row per user with a kept cart: lifetime counts and sums, first and last dates, the
    attributes of the last cart and the profile flags.

    One grouped aggregation: the last cart's attributes come from the max of (ranking key,
    attributes), so no per-user window or join back is needed and a user with very many carts is
    combined map-side. Rows tied at rank 1 are copies of one cart (a second bill), so they differ
    only in rating, and the struct order keeps the greatest rating as a per-column max would.
    """
    t = _tables(spark, root)
    f = _facts_base(t)
    svc = fixed(serviceable_postcodes(t).toDF("__svc"))
    f = f.join(svc, f["postal_code"] == svc["__svc"], "left")
    delivered = F.col("status") == "delivered"
    zero = F.lit(0).cast("decimal(18,2)")
    last_attrs = F.struct(F.col("__ka").alias("k"), F.col("rating"), F.col("city"), F.col("postal_code"),
                          F.col("co_device_method").alias("device_method"), F.col("coupon_code"), F.col("status"),
                          F.col("company_name"), F.col("otd"), F.col("has_reschedules"), F.col("has_incidence"),
                          F.col("has_other_incidence"), F.col("has_product_incidence"))
    gmv = F.sum(F.coalesce("price_p", zero) - F.coalesce("discount_p", zero))
    ors = F.sum("ors")
    m = "decimal(18,2)"
    g = f.groupBy("user_id").agg(
        F.max("__svc").isNotNull().alias("service_available"),
        F.max(last_attrs).alias("__last"),
        F.max(F.struct(F.col("__kb").alias("k"), F.col("status"))).alias("__last_any"),
        ors.cast("long").alias("ors"),
        F.min("date_delivered").alias("first_delivered"),
        F.max("date_delivered").alias("last_delivered"),
        F.max("last_update").alias("last_deal"),
        F.sum("price_p").cast(m).alias("price"),
        F.sum("discount_p").cast(m).alias("discount"),
        gmv.cast(m).alias("gmv"),
        F.when(ors == 0, F.lit(None)).otherwise(F.round(gmv / ors, 2)).cast(m).alias("avg_cart"),
        (F.count_distinct(F.when(delivered, F.col("company_id"))) > 1).alias("multitienda"),
        F.bool_or(F.coalesce(F.col("express"), F.lit(False))).alias("express"))
    last = F.col("__last")
    last_delivered = last["status"] == "delivered"
    return g.select(
        "user_id", "service_available", last["city"].alias("city"), last["postal_code"].alias("postal_code"), "ors",
        "first_delivered", "last_delivered", "last_deal", "price", "discount", "gmv",
        last["device_method"].alias("device_method"), "avg_cart", last["coupon_code"].alias("coupon_code"),
        last["rating"].alias("last_rating"), "multitienda",
        (~F.when(last_delivered, last["company_name"]).isin(*NO_MARKUP_COMPANIES)).alias("last_with_markup"),
        "express",
        (last_delivered & (F.coalesce(~last["otd"], F.lit(False)) | last["has_reschedules"])).alias("last_not_otd"),
        (F.col("__last_any")["status"] == "canceled").alias("last_canceled"),
        (last_delivered & (last["has_incidence"] | last["has_other_incidence"] | last["has_product_incidence"]))
        .alias("last_order_incidence"))


def last_order_per_user(spark, root: str | None = None) -> DataFrame:
    """Each user's rank-1 carts under the 'last cart' order (delivered first, slot start,
    delivery, update, id) and the 'latest expected' order, with both rank values."""
    t = _tables(spark, root)
    carts = kept_carts(t, cart_cols=["id", "cash_order_id", "status", "shopper_timeslot_id", "date_delivered",
                           "last_update", "expected_delivering_time"])
    slot = _slot(t)
    c = carts.join(slot, carts["shopper_timeslot_id"] == slot["__slot_id"], "left")
    c = c.withColumn("ka", desc_nulls_first_key(c, F.col("status") == "delivered",
                                               F.coalesce(F.col("slot_start"), F.lit(0).cast("long")),
                                               "date_delivered", "last_update", "id"))
    c = c.withColumn("kb", desc_nulls_first_key(c, "expected_delivering_time", "last_update", "id"))
    c = c.select("user_id", "id", "ka", "kb")
    tops = c.groupBy("user_id").agg(F.max("ka").alias("ma"), F.max("kb").alias("mb"))
    cand = (split_join(c, tops, "user_id", t.frequent_users, F.col("id")).where((F.col("ka") == F.col("ma")) | (F.col("kb") == F.col("mb")))
            .select("user_id", F.col("id").alias("cart_id"), F.col("ka").alias("cka"), F.col("kb").alias("ckb")))
    # Rank = 1 + carts of the user strictly ahead; counted by a join of the few candidates per user.
    ahead = (split_join(c, cand, "user_id", t.frequent_users, F.col("id"))
             .groupBy("user_id", "cart_id")
             .agg((F.count_if(F.col("ka") > F.col("cka")) + 1).cast("int").alias("rank_last"),
                  (F.count_if(F.col("kb") > F.col("ckb")) + 1).cast("int").alias("rank_last_any")))
    return ahead


def contactable_users(spark, root: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    u = t.read("app_user", "id", "email", "phone")
    return u.where(F.col("email").isNotNull() | F.col("phone").isNotNull()) \
        .select(F.col("id").alias("user_id"), "email", "phone")
