"""Hand-computed cases for the rules that are easy to misread."""

import json
from datetime import datetime, timezone
from decimal import Decimal

from larder.functions.text import normalize_postcode
from larder.functions.time import day_epoch_ms
from larder.plans import  exports, helpdesk, orders
from minidb import make_db

T = 1706704200  # 2024-01-31 12:30:00 UTC, the sample clock
DAY = 86400


def ts(s):
    return int(datetime.fromisoformat(s).replace(tzinfo=timezone.utc).timestamp())


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_normalize_postcode_cases(spark):
    cases = [("8001", "Spain", "08001"), ("28001", "España", "28001"), ("999", "Spain", None), ("0999", "Spain", None),
             ("28A01", "Spain", None), ("", "Spain", None), ("123456", "Spain", None), ("1234-567", "Spain", None),
             (None, "Spain", None), ("10011", "Romania", "010011"), ("1234567", "Romania", "234567"),
             ("10011", "Romani", "10011"), ("AB1", "Hungary", "AB1"), (" 8001", "Spain", "08001")]
    df = spark.createDataFrame([(v, c) for v, c, _ in cases], "v string, c string")
    got = [r[0] for r in df.select(normalize_postcode("v", "c")).collect()]
    assert got == [e for _, _, e in cases]


def test_day_epoch_ms(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 17, 45),)], "t timestamp")
    assert df.select(day_epoch_ms("t")).first()[0] == 1704153600000


def _db(spark, tmp_path, **tables):
    return make_db(spark, str(tmp_path), **tables)


def test_top_rated_users_latest_rating_only(spark, tmp_path):
    users = [{"id": u} for u in (1, 2, 3)]
    orders_ = [{"id": u, "user_id": u} for u in (1, 2, 3)]
    carts = [{"id": u, "cash_order_id": u, "status": "delivered"} for u in (1, 2, 3)]
    bills = [{"id": 1, "cart_id": 1, "rating": 1, "date": 100}, {"id": 2, "cart_id": 1, "rating": 5, "date": 200},
             {"id": 3, "cart_id": 2, "rating": 5, "date": 100}, {"id": 4, "cart_id": 2, "rating": 4, "date": 200},
             {"id": 5, "cart_id": 3, "rating": 5, "date": 100}, {"id": 6, "cart_id": 3, "rating": None, "date": 200}]
    root = _db(spark, tmp_path, app_user=users, cash_order=orders_, cart=carts, shopper_bill=bills)
    assert rows(orders.top_rated_users(spark, root), "user_id") == [(1,), (3,)]


def test_amount_rules(spark, tmp_path):
    carts = [{"id": 1, "cash_order_id": 1, "status": "delivered", "shopper_total_price": None, "total_price": 20,
              "total_price_discount": 0},
             {"id": 2, "cash_order_id": 2, "status": "delivered", "shopper_total_price": 20, "total_price_discount": 0}]
    co = [{"id": 1, "delivery_price": 5, "delivery_price_discount": 0},
          {"id": 2, "delivery_price": None, "delivery_price_discount": 0}]
    root = _db(spark, tmp_path, cart=carts, cash_order=co)
    got = {r["cart_id"]: (r["price_p"], r["price_e"]) for r in orders.cart_amounts(spark, root).collect()}
    assert got[1] == (Decimal("5.00"), Decimal("25.00"))
    assert got[2] == (Decimal("20.00"), None)


def test_express_counts_hour_boundaries(spark, tmp_path):
    carts = [{"id": 1, "cash_order_id": 1, "status": "delivered", "shopper_timeslot_id": 1},
             {"id": 2, "cash_order_id": 2, "status": "delivered", "shopper_timeslot_id": 2}]
    co = [{"id": 1, "finish_datetime": ts("2024-01-10 10:59:00")}, {"id": 2, "finish_datetime": ts("2024-01-10 10:00:00")}]
    slots = [{"id": 1, "start_datetime": ts("2024-01-10 13:01:00")}, {"id": 2, "start_datetime": ts("2024-01-10 12:59:00")}]
    root = _db(spark, tmp_path, cart=carts, cash_order=co, shopper_timeslot=slots)
    got = dict(rows(orders.delivery_flags(spark, root), "cart_id", "express"))
    assert got == {1: False, 2: True}


def test_days_without_order_cap(spark, tmp_path):
    users = [{"id": u} for u in (1, 2, 3)]
    co = [{"id": u, "user_id": u} for u in (1, 2)]
    carts = [{"id": 1, "cash_order_id": 1, "status": "delivered", "date_delivered": T - 100 * DAY},
             {"id": 2, "cash_order_id": 2, "status": "delivered", "date_delivered": T - 101 * DAY}]
    root = _db(spark, tmp_path, app_user=users, cash_order=co, cart=carts)
    assert rows(orders.days_without_order(spark, root), "user_id", "days_without_ors") == [(1, 100), (2, 999), (3, 999)]


def test_null_expected_time_ranks_first(spark, tmp_path):
    users = [{"id": 1}]
    co = [{"id": 1, "user_id": 1}]
    carts = [{"id": 1, "cash_order_id": 1, "status": "started", "expected_delivering_time": None, "last_update": 1},
             {"id": 2, "cash_order_id": 1, "status": "started", "expected_delivering_time": 500, "last_update": 2}]
    root = _db(spark, tmp_path, app_user=users, cash_order=co, cart=carts)
    got = {r["cart_id"]: (r["rank_last"], r["rank_last_any"]) for r in orders.last_order_per_user(spark, root).collect()}
    assert got[1][1] == 1 and got[2][1] == 2


def test_two_bills_double_the_rollup(spark, tmp_path):
    users = [{"id": 1, "email": "a@x"}]
    co = [{"id": 1, "user_id": 1, "delivery_price": 0, "delivery_price_discount": 0}]
    carts = [{"id": 1, "cash_order_id": 1, "status": "delivered", "shopper_total_price": 20, "shopper_timeslot_id": 1,
              "date_delivered": T - DAY}]
    slots = [{"id": 1, "shopper_id": 7}]
    bills = [{"id": 1, "cart_id": 1, "shopper_id": 7, "rating": 4}, {"id": 2, "cart_id": 1, "shopper_id": 7, "rating": 5}]
    root = _db(spark, tmp_path, app_user=users, cash_order=co, cart=carts, shopper_timeslot=slots, shopper_bill=bills)
    r = orders.user_rollup(spark, root).first()
    assert r["ors"] == 2 and r["price"] == Decimal("40.00")


def test_profile_wallet_and_duplicate_coupons(spark, tmp_path):
    users = [{"id": 1, "email": "a@x"}, {"id": 2, "email": "b@x"}]
    co = [{"id": 1, "user_id": 1}]
    carts = [{"id": 1, "cash_order_id": 1, "status": "delivered", "date_delivered": T - DAY, "last_update": T - DAY}]
    coupons = [{"id": 1, "user_id": 1, "type": "person", "code": "A1", "pending": 3},
               {"id": 2, "user_id": 1, "type": "person", "code": "A2", "pending": 4},
               {"id": 3, "user_id": 2, "type": "person", "code": "B1", "pending": 10}]
    root = _db(spark, tmp_path, app_user=users, cash_order=co, cart=carts, coupon=coupons)
    out = exports.export_users_all(spark, root).collect()
    assert len(out) == 3 and len(exports.export_users_all(spark, root).columns) == 35
    u2 = [r for r in out if r["user_id"] == 2][0]
    assert u2["ors"] is None and u2["wallet"] == Decimal("0.00") and u2["days_without_ors"] == 999
    assert u2["last_rating_5"] is False


def test_abandoned_cart_shows_eight_items_and_counts_pictured(spark, tmp_path):
    users = [{"id": 1, "email": "a@x"}, {"id": 2, "email": "b@x"}]
    co = [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}]
    carts = [{"id": 1, "cash_order_id": 1, "status": "started", "last_update": T - 3600, "date_started": T - 7200},
             {"id": 2, "cash_order_id": 2, "status": "started", "last_update": T - 7200},
             {"id": 3, "cash_order_id": 2, "status": "delivered", "last_update": T - 3600}]
    listing = [{"id": i, "name": f"p{i}", "picture": (None if i == 10 else f"ab{i}.jpg")} for i in range(1, 11)]
    items = [{"id": i, "cart_id": 1, "product_shop_id": i, "total_price": 1, "quantity": 1, "date_changed": T - i}
             for i in range(1, 11)]
    items += [{"id": 100, "cart_id": 2, "product_shop_id": 1, "date_changed": T}, {"id": 101, "cart_id": 3,
                                                                                    "product_shop_id": 2, "date_changed": T}]
    root = _db(spark, tmp_path, app_user=users, cash_order=co, cart=carts, product_listing=listing, cart_product=items)
    out = exports.export_abandoned_carts(spark, root).collect()
    assert [r["user_id"] for r in out] == [1]
    r = out[0]
    assert r["total_products"] == 9 and r["name_1"] == "p1" and r["name_8"] == "p8"
    assert r["picture_1"] == "https://img.example.invalid/products/ab/ab1.jpg"


def _conv(i, status, waiting, updated):
    return {"id": i, "status": status, "customerWaitingSince": {"time": waiting}, "userUpdatedAt": updated}


def test_conversation_close_and_snapshot(spark, tmp_path):
    run1 = datetime(2024, 1, 30, 2, 0)
    run2 = datetime(2024, 1, 31, 2, 0)
    b1 = {"data": [_conv(1, "active", "2024-01-29T00:00:00Z", "2024-01-29T00:00:00Z"),
                   _conv(2, "active", "2024-01-20T00:00:00Z", "2024-01-29T00:00:00Z"),
                   _conv(3, "active", "2024-01-29T00:00:00Z", "2024-01-29T00:00:00Z")]}
    b2 = {"data": [_conv(3, "active", "2024-01-29T00:00:00Z", "2024-01-30T00:00:00Z")]}
    pages = [{"file_path": "landing/conversations/a.json", "landed_at": run1, "length": 1, "body": json.dumps(b1)},
             {"file_path": "landing/conversations/b.json", "landed_at": run2, "length": 1, "body": json.dumps(b2)}]
    root = _db(spark, tmp_path, api_page=pages)
    assert rows(helpdesk.load_conversations(spark, root), "id", "status") == [(1, "closed"), (2, "active"), (3, "active")]
    from datetime import date
    snap = rows(helpdesk.snapshot_active_conversations(spark, root), "active_date", "id")
    assert snap == [(date(2024, 1, 29), 1), (date(2024, 1, 29), 2), (date(2024, 1, 29), 3),
                    (date(2024, 1, 30), 2), (date(2024, 1, 30), 3)]
