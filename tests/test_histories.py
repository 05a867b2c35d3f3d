"""Loads over several runs, whole-history jobs and audits against their laws and plain versions."""

import json
import random
from collections import Counter
from datetime import date, datetime, timezone
from itertools import permutations

from larder.plans import analytics, calls, helpdesk, integrity
from minidb import make_db


def at(day, hour=0, month=1):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_call_loads_equal_one_and_can_be_repeated(spark, odd, tmp_path):
    stores = str(tmp_path / "table"), str(tmp_path / "ledger")
    two = calls.load_calls_incremental(spark, odd, *stores)
    assert same(two.drop("load_no"), calls.load_calls(spark, odd))
    assert {r.load_no for r in two.select("load_no").distinct().collect()} == {1, 2}
    assert same(two, calls.load_calls_incremental(spark, odd, *stores))


def test_reload_brings_in_late_calls_once(spark, tmp_path):
    """Made-up call pages: call 2 landed too late for the look-back."""
    def page(name, landed, *found):
        body = json.dumps({"calls": [{"id": i, "started_at": int(start.timestamp()), "status": s} for i, start, s in found]})
        return {"file_path": f"landing/calls/{name}.json", "landed_at": landed, "length": len(body), "body": body}

    root = make_db(spark, str(tmp_path / "db"), api_page=[
        page("a", at(16), (1, at(16), "new")), page("b", at(25), (2, at(17), "late"), (1, at(16), "changed")), page("c", at(30), (3, at(30), "after"))])
    stores = {"state_dir": str(tmp_path / "table"), "ledger_dir": str(tmp_path / "ledger")}
    found = lambda df: sorted((r.id, r.status) for r in df.collect())
    assert found(calls.load_calls(spark, root, **stores)) == [(1, "new"), (3, "after")]
    for _ in range(2):
        assert found(calls.reload_calls_period(spark, root, **stores)) == [(1, "changed"), (2, "late"), (3, "after")]
    assert found(calls.load_calls(spark, root, **stores)) == [(1, "changed"), (2, "late"), (3, "after")]


def test_status_history(spark, tmp_path):
    """Made-up conversation pages that land out of order."""
    def page(name, landed, *found):
        body = json.dumps({"data": [{"id": i, "mailboxId": m, "status": s, "userUpdatedAt": t} for i, t, s, m in found]})
        return {"file_path": f"landing/conversations/{name}.json", "landed_at": landed, "length": len(body), "body": body}

    times = [f"2024-01-0{d}T00:00:00Z" for d in range(1, 6)]
    pages = [page("b", at(9), (1, times[2], "closed", 3), (1, times[0], "active", 1), (2, None, "active", 1)),
             page("a", at(10), (1, times[1], "active", 2), (1, times[3], None, 4), (1, times[4], None, 5)),
             page("a", at(8), (1, times[2], "pending", 9))]
    root = make_db(spark, str(tmp_path), api_page=pages + pages[:1])
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.mailbox_id, r.versions)
           for r in helpdesk.conversation_status_history(spark, root).orderBy("valid_from").collect()]
    assert got == [(1, 3, "active", 2, 2), (3, 4, "closed", 3, 1), (4, None, None, 5, 2)]


def test_companions_equal_counting_pairs(spark, tmp_path):
    r = random.Random(1)
    carts = {i: [r.choice([*range(9), 1, 1, None]) for _ in range(r.randrange(1, 6))] for i in range(40)}
    status = {i: r.choice(["delivered", "delivered", "started", None]) for i in carts}
    root = make_db(spark, str(tmp_path), cart=[{"id": i, "status": s} for i, s in status.items()],
                   cart_product=[{"id": i, "cart_id": i, "product_shop_id": p} for i, items in carts.items() for p in items])
    sets = [{*items} - {None} for i, items in carts.items() if status[i] == "delivered"]
    one, two = Counter(p for s in sets for p in s), Counter(x for s in sets for x in permutations(s, 2))
    expected = {}
    for p in one:
        best = sorted((-n, b) for (a, b), n in two.items() if a == p)[:4]
        expected |= {(p, k): (b, -n) for k, (n, b) in enumerate(best, 1)}
    got = analytics.product_companions(spark, root, keep=4).collect()
    assert {(x.product_shop_id, x["rank"]): (x.companion_id, x.carts) for x in got} == expected
    for x in got:
        assert abs(x.confidence - x.carts / one[x.product_shop_id]) < 1e-9
        assert abs(x.lift - x.confidence / (one[x.companion_id] / sum(map(bool, sets)))) < 1e-9


def test_pairs_of_items_get_more_tasks_as_they_grow(spark, tmp_path):
    root = make_db(spark, str(tmp_path), cart=[{"id": i, "status": "delivered"} for i in range(2)],
                   cart_product=[{"id": 100 * i + p, "cart_id": i, "product_shop_id": p} for i in range(2) for p in range(i, 30)])
    some, many = analytics.product_companions(spark, root), analytics.product_companions(spark, root, per_task=20)
    tasks = -(-(30 * 29 // 2 + 29 * 28 // 2) // 20)
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and plan.count(f", {tasks}") == 2
    assert sorted(some.collect()) == sorted(many.collect()) and many.count() == 300


def test_reference_audit(spark, tmp_path):
    root = make_db(spark, str(tmp_path), shop=[{"id": 1, "postalcode_ids": [4, 5, 5, None]}, {"id": 2, "postalcode_ids": None}],
                   postcode=[{"id": 4}, {"id": 4}], cart=[{"id": 1, "shop_id": 1, "reassignments": [(8, None)]}, {"id": 2, "shop_id": 9}, {"id": 3, "shop_id": 9}])
    got = {r.reference: tuple(r)[1:] for r in integrity.reference_integrity_audit(spark, root).collect()}
    assert len(got) == 15 and got["coupon.user_id"] == ("app_user", 0, 0, 0, 0)
    assert got["shop.postalcode_ids"] == ("postcode", 4, 1, 2, 1)
    assert got["cart.shop_id"] == ("shop", 3, 0, 2, 1)
    assert got["cart.cash_order_id"] == ("cash_order", 3, 3, 0, 0)
    assert got["cart.reassignments.previous_shopper_timeslot_id"] == ("shopper_timeslot", 1, 0, 1, 1)
