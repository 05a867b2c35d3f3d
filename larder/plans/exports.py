"""The three CRM feeds (customer profile, delivered carts, abandoned carts) in four time modes.

The profile is one lazy plan: the user table left-joined to the rollup of kept carts, the user's
own personal coupon, the latest referral date and the top-rating flag. The other time modes build
the same plan over the rows of the users that changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import full_name, normalize_postcode
from larder.functions.time import day_epoch_ms, epoch_day_ms, hour_floor, midnight, to_epoch
from larder.operators.sizing import fixed
from larder.plans import orders as O
from larder.plans.orders import _tables
from larder.session import new_work_dir, resolve_as_of
from larder.sources.sinks import write_csv
from larder.sources.tables import Tables

MODES = ("incremental", "day", "month", "all")

USER_COLUMNS = ["user_id", "service_available", "city", "postal_code", "ors", "first_order_date", "last_order_date",
                "last_deal_date", "price", "discount", "gmv", "device_method", "avg_cart", "coupon_code", "last_rating",
                "phone", "email", "email_subscribed", "email_verified", "date_joined", "full_name", "locale", "wallet",
                "wallet_currency", "member_get_member_code", "days_without_ors", "multitienda", "last_with_markup",
                "express", "last_not_otd", "last_canceled", "last_order_incidence", "date_mgm", "last_rating_5",
                "date_last_rating"]

CART_COLUMNS = ["cart_id", "user_id", "postal_code", "currency", "device_method", "status", "city", "products",
                "company", "coupon_code", "price", "discount", "gmv", "last_update", "rating", "delivered_date",
                "user_email"]


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown export mode {mode!r}; expected one of {MODES}")
    return mode


# ---- users ---------------------------------------------------------------------------------

def _users_base(t: Tables, referrers: DataFrame) -> DataFrame:
    roll = O.user_rollup(t)
    users = t.read("app_user", "id", "email", "phone", "email_subscribed", "email_verified", "date_joined",
                   "date_registered", "last_access", "name", "surname", "locale")
    users = users.where(F.col("email").isNotNull() | F.col("phone").isNotNull())
    coupon = (t.read("coupon", "user_id", "type", "pending", "currency", "code").where(F.col("type") == "person")
              .select(F.col("user_id").alias("__cp_user"), F.col("pending").alias("__pending"),
                      F.col("currency").alias("wallet_currency"), F.col("code").alias("member_get_member_code")))
    mgm = referrers.toDF("__m_user", "__date_mgm")
    r5 = O.top_rated_users(t).toDF("__r_user", "__date_last_rating")
    roll2 = roll.withColumnRenamed("user_id", "__roll_user")
    j = users.join(roll2, users["id"] == roll2["__roll_user"], "left")
    # The wallet joins through the rollup, so users without kept carts get no coupon row.
    j = j.join(coupon, F.col("__roll_user") == F.col("__cp_user"), "left")
    j = j.join(mgm, F.col("id") == F.col("__m_user"), "left")
    j = j.join(r5, F.col("id") == F.col("__r_user"), "left")
    return j


def _user_select(j: DataFrame, as_of) -> DataFrame:
    days = O.days_without(F.col("last_delivered"), as_of)
    return j.select(
        F.col("id").alias("user_id"), "service_available", "city", "postal_code", "ors",
        epoch_day_ms("first_delivered").alias("first_order_date"),
        epoch_day_ms("last_delivered").alias("last_order_date"),
        epoch_day_ms("last_deal").alias("last_deal_date"),
        "price", "discount", "gmv", "device_method", "avg_cart", "coupon_code", "last_rating",
        "phone", "email", "email_subscribed", "email_verified",
        epoch_day_ms("date_joined").alias("date_joined"),
        full_name("name", "surname").alias("full_name"), "locale",
        F.coalesce(F.col("__pending"), F.lit(0).cast("decimal(18,2)")).alias("wallet"),
        "wallet_currency", "member_get_member_code",
        days.alias("days_without_ors"),
        "multitienda", "last_with_markup", "express", "last_not_otd", "last_canceled", "last_order_incidence",
        day_epoch_ms(F.col("__date_mgm")).alias("date_mgm"),
        F.col("__r_user").isNotNull().alias("last_rating_5"),
        day_epoch_ms(F.col("__date_last_rating")).alias("date_last_rating"),
    )


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, so that it is computed once and its size is known."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changed_users(t: Tables, mode: str, as_of, referrers: DataFrame) -> DataFrame:
    """Each user with a deal, delivery, registration, access or referral in the time of ``mode``, once.

    A user's latest deal or delivery reaches a cutoff exactly if any of their carts does, so the scans
    of carts and users take the cutoffs as filters, and no cart outside the time is read."""
    if mode == "incremental":
        referral = hour_floor(as_of - timedelta(hours=6))
        activity = access = to_epoch(referral)
    else:
        days = timedelta(days=1 if mode == "day" else 30)
        referral = hour_floor(as_of - days)
        activity, access = to_epoch(midnight(as_of) - days), to_epoch(referral)
    by_cart = O.carts_with_orders(t.replaced(cart=t.read("cart").where((F.col("last_update") >= activity) | (F.col("date_delivered") >= activity))),
                                  cart_cols=["id", "cash_order_id", "status"], require_user=False).select("user_id")
    by_user = t.read("app_user", "id", "date_registered", "last_access") \
        .where((F.col("date_registered") >= activity) | (F.col("last_access") >= access)).select(F.col("id").alias("user_id"))
    # A referral date passes when its midnight reaches the cutoff.
    by_referral = referrers \
        .where(F.unix_date("date_mgm").cast("long") * 86400 >= to_epoch(referral)).select("user_id")
    return by_cart.unionByName(by_user).unionByName(by_referral).where("user_id is not null").distinct()


def tables_of_users(t: Tables, users: DataFrame, folder: str) -> Tables:
    """The order database reduced to what belongs to ``users`` (user_id).

    Their ids, orders and carts are written to ``folder`` first. From then on Spark knows how few they are, and
    can send them to the scans of the larger tables instead of shuffling those."""
    def only(name: str, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
        return t.read(name).join(keys.toDF(column), column, how)

    ids = stored(users, f"{folder}/users")
    order = stored(only("cash_order", "user_id", ids), f"{folder}/cash_order")
    cart = stored(only("cart", "cash_order_id", order.select("id")), f"{folder}/cart")
    slots = cart.select("shopper_timeslot_id").unionByName(
        cart.select(F.explode(F.flatten(F.transform("reassignments", lambda r: F.array(r["previous_shopper_timeslot_id"], r["new_shopper_timeslot_id"])))).alias("shopper_timeslot_id")))
    coupon = t.read("coupon")
    own = coupon.join(ids, "user_id", "left_semi")
    used = coupon.join(ids, "user_id", "left_anti").join(cart.select(F.explode("coupon_ids").alias("id")), "id", "left_semi")
    return t.replaced(
        app_user=only("app_user", "id", ids), cash_order=order, cart=cart, coupon=own.unionByName(used),
        cart_product=only("cart_product", "cart_id", cart.select("id")), shopper_bill=only("shopper_bill", "cart_id", cart.select("id")),
        shopper_timeslot=only("shopper_timeslot", "id", slots))


def export_users(spark, root: str | None = None, *, mode: str = "all", as_of=None) -> DataFrame:
    """The customer profile. Every mode but ``all`` finds the users that changed first and builds the
    profile from their rows alone; totals stay lifetime totals."""
    t = _tables(spark, root)
    check_mode(mode)
    as_of = resolve_as_of(t.spark, as_of)
    referrers = O.recent_referrers(t, as_of=as_of)
    if mode != "all":
        folder = new_work_dir(t.spark, "changed-users")
        referrers = stored(referrers, f"{folder}/referrers")
        t = tables_of_users(t, changed_users(t, mode, as_of, referrers), folder)
    return _user_select(_users_base(t, referrers), as_of)


def users_changed_since(spark, root: str | None = None, *, as_of=None) -> DataFrame:
    """Ids of contactable users the incremental profile selects (each once)."""
    t = _tables(spark, root)
    as_of = resolve_as_of(t.spark, as_of)
    changed = changed_users(t, "incremental", as_of, O.recent_referrers(t, as_of=as_of))
    return changed.join(O.contactable_users(t), "user_id", "left_semi")


# ---- carts ---------------------------------------------------------------------------------

def export_carts(spark, root: str | None = None, *, mode: str = "all", as_of=None, since=None) -> DataFrame:
    """Delivered carts of contactable users with geography (delivery postcode and the city lookup
    only), amounts under the export rule, coupon, assigned-shopper rating and company.
    ``since`` (a datetime) gives the fixed-date variant."""
    t = _tables(spark, root)
    check_mode(mode)
    as_of = resolve_as_of(t.spark, as_of)
    carts = t.read("cart", *O.AMOUNT_CART_COLS, "shop_id", "delivery_postalcode_id", "shopper_timeslot_id",
                   "num_products", "num_products_taken", "last_update", "date_delivered") \
        .where(F.col("status") == "delivered")
    cutoff = None
    if since is not None:
        cutoff = to_epoch(since)
    elif mode == "incremental":
        cutoff = to_epoch(hour_floor(as_of - timedelta(hours=1)))
    elif mode == "day":
        cutoff = to_epoch(as_of - timedelta(days=1))
    elif mode == "month":
        cutoff = to_epoch(as_of - timedelta(days=30))
    if cutoff is not None:
        # Raw epoch comparisons reach the Parquet scan as pushed filters.
        carts = carts.where((F.col("last_update") >= cutoff) | (F.col("date_delivered") >= cutoff))
    co = t.read("cash_order", "id", "user_id", "delivery_price", "delivery_price_discount", "device_method", "currency") \
        .toDF("__co_id", "user_id", "co_delivery_price", "co_delivery_price_discount", "device_method", "currency")
    users = O.contactable_users(t).select(F.col("user_id").alias("__u"), F.col("email").alias("user_email"))
    slot = O._slot(t)
    bills = t.read("shopper_bill", "cart_id", "shopper_id", "rating").toDF("__b_cart", "__b_shopper", "rating")
    d = O._postcode_side(t, prefix="d")
    cc = fixed(O.city_country(t).toDF("__cc_city", "__cc_country"))
    shop = fixed(t.read("shop", "id", "company_name").toDF("__s_id", "company"))
    coupon = O.coupon_per_cart(t).toDF("__cc_cart", "coupon_code")
    j = (carts.join(co, carts["cash_order_id"] == co["__co_id"], "inner")
         .join(users, F.col("user_id") == F.col("__u"), "inner")
         .join(slot, F.col("shopper_timeslot_id") == F.col("__slot_id"), "left")
         .join(bills, (F.col("id") == F.col("__b_cart")) & (F.col("slot_shopper_id") == F.col("__b_shopper")), "left")
         .join(d, F.col("delivery_postalcode_id") == F.col("d_id"), "left")
         .join(cc, F.col("d_city") == F.col("__cc_city"), "left")
         .join(shop, F.col("shop_id") == F.col("__s_id"), "left")
         .join(coupon, F.col("id") == F.col("__cc_cart"), "left"))
    j = O._amounts(j)
    country = F.coalesce(F.col("d_country"), F.col("__cc_country"), F.lit(""))
    return j.select(
        F.col("id").alias("cart_id"), "user_id",
        normalize_postcode(F.col("d_value"), country).alias("postal_code"),
        "currency", "device_method", "status", F.col("d_city").alias("city"),
        F.coalesce("num_products_taken", "num_products").alias("products"),
        "company", "coupon_code",
        F.col("price_e").alias("price"), F.col("discount_e").alias("discount"), F.col("gmv_e").alias("gmv"),
        epoch_day_ms("last_update").alias("last_update"), "rating",
        epoch_day_ms("date_delivered").alias("delivered_date"), "user_email")


# ---- abandoned carts -----------------------------------------------------------------------

def export_abandoned(spark, root: str | None = None, *, mode: str = "all", as_of=None) -> DataFrame:
    t = _tables(spark, root)
    check_mode(mode)
    return O.abandoned_carts(t, as_of=as_of, since_hours=24 if mode == "incremental" else None)


# ---- the bundle ----------------------------------------------------------------------------

def export_bundle(spark: SparkSession, root: str, mode: str = "incremental", as_of=None, out_dir: str | None = None,
                  sep: str = ",") -> DataFrame:
    """Write the carts, abandoned-cart and users feeds of ``mode`` as one headed CSV each under
    ``out_dir`` (a fresh folder in the shared folder by default) and report the rows written."""
    check_mode(mode)
    t = Tables(spark, root)
    as_of = resolve_as_of(spark, as_of)
    out_dir = out_dir or new_work_dir(spark, f"crm-export-{mode}")
    feeds = [("carts", export_carts(t, mode=mode, as_of=as_of)),
             ("abandoned", export_abandoned(t, mode=mode, as_of=as_of)),
             ("users", export_users(t, mode=mode, as_of=as_of))]
    rows = [(name, write_csv(df, f"{out_dir}/{name}", sep=sep).count()) for name, df in feeds]
    return spark.createDataFrame(rows, "file string, row_count long")


# ---- named feeds ---------------------------------------------------------------------------

def export_users_all(spark, root: str, as_of=None) -> DataFrame:
    """Profile of every contactable user (35 columns)."""
    return export_users(spark, root, mode="all", as_of=as_of)


def export_users_incremental(spark, root: str, as_of=None) -> DataFrame:
    """Profiles of users with a deal, delivery, registration, access or referral since the hour
    six hours before as_of."""
    return export_users(spark, root, mode="incremental", as_of=as_of)


def export_users_day(spark, root: str, as_of=None) -> DataFrame:
    return export_users(spark, root, mode="day", as_of=as_of)


def export_users_month(spark, root: str, as_of=None) -> DataFrame:
    return export_users(spark, root, mode="month", as_of=as_of)


def write_feed(spark, df: DataFrame, name: str, out_path: str | None = None) -> DataFrame:
    """Write a feed as one headed comma-separated file (in a fresh shared folder by default) and
    return the rows written."""
    return write_csv(df, out_path or f"{new_work_dir(spark, 'crm-feed')}/{name}")


def export_carts_all(spark, root: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Every delivered cart of a contactable user, written as one CSV file."""
    return write_feed(spark, export_carts(spark, root, mode="all", as_of=as_of), "carts", out_path)


def export_carts_incremental(spark, root: str, as_of=None) -> DataFrame:
    """Delivered carts updated or delivered since the start of the previous hour."""
    return export_carts(spark, root, mode="incremental", as_of=as_of)


def export_carts_day(spark, root: str, as_of=None) -> DataFrame:
    return export_carts(spark, root, mode="day", as_of=as_of)


def export_carts_month(spark, root: str, as_of=None) -> DataFrame:
    return export_carts(spark, root, mode="month", as_of=as_of)


def export_abandoned_carts(spark, root: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Users whose latest pictured cart is still started and was updated in the last two days,
    written as one CSV file."""
    return write_feed(spark, export_abandoned(spark, root, mode="all", as_of=as_of), "abandoned", out_path)


def export_abandoned_carts_incremental(spark, root: str, as_of=None) -> DataFrame:
    return export_abandoned(spark, root, mode="incremental", as_of=as_of)
