"""Order metrics, feeds, landings and reports on small databases written by hand, with results worked
out by hand. All people, addresses and messages are made up for the tests."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest
from minidb import make_db

from larder.operators.ranking import numbered
from larder.plans import calls, exports, orders, referrals

NOW = int(datetime(2024, 1, 31, 12, 30, tzinfo=timezone.utc).timestamp())
HOUR, DAY = 3600, 86400


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def page(feed, n, landed, **body):
    text = json.dumps(body)
    return {"file_path": f"landing/{feed}/{n}.json", "landed_at": datetime.fromisoformat(landed), "length": len(text), "body": text}


def report(path, text, landed="2024-01-20T00:00:00"):
    return {"file_path": f"reports/{path}", "landed_at": datetime.fromisoformat(landed), "length": len(text), "content": text}


@pytest.fixture(scope="module")
def shop_db(spark, tmp_path_factory):
    """Two customers in Madrid and Cluj, four carts, nine pictured items in one of them."""
    return make_db(
        spark, str(tmp_path_factory.mktemp("shop")),
        postcode=[{"id": 1, "value": "8001", "city": "Madrid", "country": "España", "area_name": "Madrid"},
                  {"id": 2, "value": "10011", "city": "Bucharest", "country": "Spain", "area_name": "Cluj"},
                  {"id": 3, "value": "28001", "city": "Madrid", "country": None, "area_name": "RO"},
                  {"id": 4, "value": "1", "city": "Madrid", "country": "Singapur"}, {"id": 5, "value": "2", "country": "Spain"}],
        app_user=[{"id": 1, "email": "a@mail.example", "postalcode_id": 1}, {"id": 2, "email": "b@mail.example", "postalcode_id": 3}, {"id": 3}],
        cash_order=[{"id": 1, "user_id": 1, "delivery_price": 5, "delivery_price_discount": 1, "finish_datetime": NOW - 9 * DAY},
                    {"id": 2, "user_id": 2, "delivery_price": None, "delivery_price_discount": 0}, {"id": 3, "user_id": 99}],
        shop=[{"id": 1, "company_id": 7, "company_name": "Lidl", "is_active": 1, "postalcode_ids": [1]}],
        shopper_timeslot=[{"id": 1, "shopper_id": 50, "start_datetime": NOW - 9 * DAY + HOUR, "finish_datetime": NOW - 9 * DAY + 3 * HOUR}],
        shopper_bill=[{"id": 1, "cart_id": 10, "shopper_id": 50, "rating": 4}, {"id": 2, "cart_id": 10, "shopper_id": 51, "rating": 1}],
        coupon=[{"id": 1, "user_id": 2, "type": "person", "code": "BOB"}, {"id": 2, "type": "promo", "code": "TEN"}],
        cart=[{"id": 10, "cash_order_id": 1, "shop_id": 1, "status": "delivered", "delivery_postalcode_id": 2, "shopper_timeslot_id": 1, "shopper_total_price": 20,
               "total_price": 30, "total_price_discount": 2, "last_update": NOW - 9 * DAY, "date_delivered": NOW - 9 * DAY + 2 * HOUR, "coupon_ids": [1, 2], "problem_types": ["late"]},
              {"id": 11, "cash_order_id": 1, "status": "started", "total_price": 7, "last_update": NOW - 2 * HOUR, "date_started": NOW - DAY},
              {"id": 12, "cash_order_id": 2, "status": "deleted", "last_update": NOW - HOUR},
              {"id": 13, "cash_order_id": 2, "status": "started", "delivery_postalcode_id": 3, "last_update": NOW - 11 * DAY},
              {"id": 14, "cash_order_id": 3, "status": "delivered", "last_update": NOW, "date_delivered": NOW}],
        product_listing=[{"id": 1, "name": "Milk", "picture": "abc.png"}, {"id": 2, "name": "Bread"}],
        cart_product=[{"id": i, "cart_id": 11, "product_shop_id": 1, "total_price": i, "quantity": i, "date_changed": None if i == 3 else 100} for i in range(1, 10)]
        + [{"id": 20, "cart_id": 11, "product_shop_id": 2}, {"id": 21, "cart_id": 12, "product_shop_id": 1}, {"id": 22, "cart_id": 13, "product_shop_id": 1},
           {"id": 23, "cart_id": 10, "product_shop_id": 1, "incident_ids": [5]}])


def test_cities_and_places_of_carts(spark, shop_db):
    assert rows(orders.city_country(spark, shop_db)) == [("Bucharest", "Romania"), ("Madrid", "Spain")]
    assert rows(orders.resolve_cart_geo(spark, shop_db)) == [
        (10, "Bucharest", "10011", "Spain", "10011"),  # the delivery address counts before the home
        (11, "Madrid", "8001", "", "8001"),  # of the home only area and postcode count
        (13, "RO", "28001", "Romani", "28001")]


def test_amounts_of_carts(spark, shop_db):
    got = {r[0]: r[1:] for r in rows(orders.cart_amounts(spark, shop_db))}
    assert got[10] == (D(25), D(3), D(22), D(25), D(3), D(22))
    assert got[11] == (D(0), D(0), D(0), D(12), D(1), D(11))
    assert got[13] == (D(0), D(0), D(0), None, D(0), None)


def test_abandoned_items_and_latest_carts(spark, shop_db):
    items = {r["cart_id"]: r for r in orders.abandoned_cart_items(spark, shop_db).collect()}
    assert set(items) == {10, 11, 12}
    assert [items[11][f"quantity_{i}"] for i in range(1, 9)] == [3, 9, 8, 7, 6, 5, 4, 2] and items[11]["total_products"] == 9
    assert items[12]["picture_1"] == orders.PICTURE_BASE + "ab/abc.png" and items[12]["name_2"] is None
    assert rows(orders.latest_cart_per_user(spark, shop_db)) == [(1, 11, "started", NOW - 2 * HOUR, 9), (2, 12, "deleted", NOW - HOUR, 1)]
    assert rows(exports.export_abandoned_carts_incremental(spark, shop_db), "user_id", "email", "total_products") == [(1, "a@mail.example", 9)]


def test_facts_of_carts(spark, shop_db):
    got = {r["cart_id"]: r for r in orders.cart_facts(spark, shop_db).collect()}
    assert set(got) == {10, 11, 13}
    a, b = got[10], got[11]
    assert (a["is_last"], a["is_last_any"], b["is_last"], b["is_last_any"]) == (True, False, False, True)
    assert (a["rating"], a["company_name"], a["coupon_code"], a["express"], a["otd"]) == (4, "Lidl", "TEN", True, True)
    assert (a["has_incidence"], a["has_product_incidence"], b["has_product_incidence"], a["gmv_p"]) == (True, True, False, D(22))


def test_delivered_carts_by_day_and_month(spark, shop_db):
    assert rows(exports.export_carts_month(spark, shop_db), "cart_id", "user_id", "rating", "price", "company") == [(10, 1, 4, D(25), "Lidl")]
    assert exports.export_carts_day(spark, shop_db).count() == 0


def test_referrals(spark, tmp_path):
    """1 brought 2, 2 brought 3, and 8 and 9 brought each other."""
    pairs = [(1, 2), (2, 3), (8, 9), (9, 8), (3, 3)]
    db = make_db(spark, str(tmp_path), coupon=[{"id": o, "user_id": o, "type": "person"} for o in {o for o, _ in pairs}],
                 cash_order=[{"id": i, "user_id": u} for i, (_, u) in enumerate(pairs)],
                 cart=[{"id": i, "cash_order_id": i, "coupon_ids": [o, o]} for i, (o, _) in enumerate(pairs)])
    assert rows(referrals.referral_components(spark, db)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (8, 8, 2), (9, 8, 2)]
    assert rows(referrals.referral_depth(spark, db)) == [(1, 0), (2, 1), (3, 2), (8, None), (9, None)]


@pytest.fixture(scope="module")
def landing_db(spark, tmp_path_factory):
    hour = 3_600_000
    events = [{"created": 10 * hour, "id": "a", "recipient": "X@mail.example", "type": "DELIVERED", "emailCampaignId": 1},
              {"created": 11 * hour, "id": "b", "recipient": "x@mail.example ", "type": "OPEN", "emailCampaignId": 1},
              {"created": 4 * hour, "id": "c", "recipient": "y@mail.example", "type": "DELIVERED", "emailCampaignId": 1},
              {"created": 11 * hour, "id": "d", "recipient": "z@mail.example", "type": "SENT", "emailCampaignId": 99}]
    survey = {"id": "s", "survey_type": "nps", "created_at": NOW, "comment": "é" * 600, "person_properties": {"agent": "Eva", "Agent": "no"}, "tags": ["t"]}
    talk = {"id": 1, "mailboxId": 5, "status": "active", "userUpdatedAt": "2024-01-05T09:00:00Z", "createdBy": {"id": 3, "first": "Ana"}, "closedByUser": None,
            "customerWaitingSince": {}, "tags": [{"tag": "x"}]}
    section = "title\n# Fecha de inicio: 20240103\n# Fecha de fin: 20240104\nday,event_count,users\n0,5,4\n\n# Fecha de inicio: 20240110\n# Fecha de fin: 20240111\nday,event_count,users\n0,7,6\n1,8,\n"
    return make_db(
        spark, str(tmp_path_factory.mktemp("landing")),
        api_page=[page("calls", 1, "2024-01-30T10:00:00", calls=[{"id": 1, "started_at": NOW - DAY, "user": {"name": "Eva"}, "tags": [], "archived": True}, {"id": 2, "started_at": NOW - 9 * DAY}]),
                  page("surveys", 1, "2024-01-30T10:00:00", data=[dict(survey, score=s, id=f"s{s}") for s in (10, 9, 7, 3)]),
                  page("conversations", 1, "2024-01-05T10:00:00", data=[talk, dict(talk, id=2, status="closed", userUpdatedAt="2023-12-31T23:59:59Z")]),
                  page("conversations", 2, "2024-01-06T10:00:00", data=[dict(talk, id=3, status="pending", userUpdatedAt="2024-01-06T00:00:00Z")]),
                  page("campaigns", 1, "2024-01-01T00:00:00", objects=[{"id": 7, "created": 5, "allEmailCampaignIds": [1, 2]}, {"id": 8, "created": None, "allEmailCampaignIds": [3]}]),
                  page("email_events", 1, "2024-01-02T00:00:00", events=events), page("email_events", 2, "2024-01-02T04:00:00", events=events[:3]),
                  page("applicant_exports", 1, "2024-01-02T00:00:00", timestamped_exports=[{"state": "running", "file_url": "reports/applicants/1.csv"}, {"state": "x", "file_url": "reports/applicants/2.csv"}])],
        report_file=[report("applicants/1.csv", "id,name\n1,no\n"), report("applicants/2.csv", 'name,id,city\n"Ana\nVidal",5,BCN\n'),
                     report("GoogleAnalytics/1.csv", "p\n" * 6 + "event_date,source,medium,sessions,users\n20231231,a,b,1,1\n20240102,a,b,2,1\n"),
                     report("firebase/1.csv", "title\n"), report("firebase/2.csv", section), report("firebase_session_start/1.csv", section.replace("0,7,6", "0,9,9")),
                     report("adwords/1.csv", "a\nb\nc\n2024-01-05,x,1,2.50\n2024-01-06,y,1,\nbroken\n"), report("facebook/1.csv", "a\nb\n2024-01-05,z,1,1\n2023-12-05,z,1,9\n")],
        cash_order=[{"id": 1, "user_id": 1}], app_user=[{"id": 1}], shop=[{"id": 1, "company_id": 1}],
        cart=[{"id": i, "cash_order_id": 1, "shop_id": 1, "status": "delivered", "date_delivered": int(datetime(2024, 1, 5 + i, tzinfo=timezone.utc).timestamp())} for i in (0, 2)])


def test_weekly_slices_are_written(spark, landing_db, tmp_path):
    got = calls.backfill_calls_weekly(spark, landing_db, out_dir=f"{tmp_path}/slices")
    assert got.count() == 2
    stored = spark.read.parquet(f"{tmp_path}/slices")
    assert rows(stored.selectExpr("id", "cast(slice_name as string)")) == rows(got.selectExpr("id", "cast(slice_name as string)"))
    assert all((r["slice_start"] - calls.BACKFILL_START).days % 7 == 0 and 0 <= r["started_at"] // DAY - r["slice_start"].toordinal() + 719163 < 7 for r in got.collect())


def test_positions_over_many_ranges(spark):
    df = spark.range(5000).selectExpr("id", "cast(pmod(id * 7919, 1000) as int) as v").repartition(7)
    got = numbered(df, "pos", df["v"].desc(), df["id"]).collect()
    assert [r["pos"] for r in got] == list(range(1, 5001)) and [(r["v"], r["id"]) for r in got] == sorted(((r["v"], r["id"]) for r in got), key=lambda x: (-x[0], x[1]))
    assert numbered(df.limit(0), "pos", df["v"]).count() == 0
