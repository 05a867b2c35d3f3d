"""The one-plan replays of the ingest loads equal a plain run-by-run simulation in Python."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from larder.plans import calls, helpdesk

FEED_LIST = {"calls": "calls", "surveys": "data", "people": "data", "conversations": "data", "campaigns": "objects",
             "email_events": "events"}


@pytest.fixture(scope="module")
def landed(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/api_page.parquet").distinct().collect()
    by_feed = defaultdict(list)
    for p in pages:
        parts = p.file_path.split("/")
        if len(parts) < 3 or parts[0] != "landing":
            continue
        feed = parts[1]
        if feed not in FEED_LIST or not p.body:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        recs = doc.get(FEED_LIST[feed]) if isinstance(doc, dict) else None
        if not isinstance(recs, list):
            continue
        lt = p.landed_at.replace(tzinfo=timezone.utc) if p.landed_at.tzinfo is None else p.landed_at
        by_feed[feed].append((lt, p.file_path, recs))
    return by_feed


def runs(pages):
    grouped = defaultdict(list)
    for lt, path, recs in pages:
        grouped[lt].extend(r for r in recs if isinstance(r, dict))
    return [(lt, grouped[lt]) for lt in sorted(grouped)]


def midnight_before(lt, days):
    d = lt.astimezone(timezone.utc).date() - timedelta(days=days)
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp())


def test_calls_upsert(spark, sf001, landed):
    table = []
    for lt, recs in runs(landed["calls"]):
        cut = midnight_before(lt, 1)
        kept = [r for r in recs if r.get("started_at") is not None and r["started_at"] >= cut]
        if not kept:
            continue
        ids = {r.get("id") for r in kept}
        table = [t for t in table if t.get("id") is None or t.get("id") not in ids] + kept
    want = Counter((r.get("id"), r.get("started_at"), r.get("status")) for r in table)
    got = Counter((r.id, r.started_at, r.status) for r in calls.load_calls(spark, sf001).collect())
    assert got == want


def key(r):
    return (r.get("id"), r.get("survey_type"))


def _iso(s):
    if s is None:
        return None
    return datetime.fromisoformat(s.replace("Z", "+00:00"))


def test_conversations_and_snapshot(spark, sf001, landed):
    table, snap = [], set()
    for lt, recs in runs(landed["conversations"]):
        cut = datetime.fromtimestamp(midnight_before(lt, 4), tz=timezone.utc)
        batch = [r for r in recs if _iso(r.get("userUpdatedAt")) is not None and _iso(r["userUpdatedAt"]) >= cut]
        if not batch:
            continue
        ids = {r.get("id") for r in batch if r.get("id") is not None}
        table = [dict(t) for t in table if t.get("id") is None or t["id"] not in ids]
        for t in table:
            w = _iso((t.get("customerWaitingSince") or {}).get("time"))
            if t.get("status") == "active" and w is not None and w >= cut:
                t["status"] = "closed"
        table += [dict(r) for r in batch]
        day = (lt - timedelta(hours=20)).date()
        snap |= {(day, t.get("id")) for t in table if t.get("status") in ("active", "pending")}
    want = Counter((t.get("id"), t.get("status")) for t in table)
    got = Counter((r.id, r.status) for r in helpdesk.load_conversations(spark, sf001).collect())
    assert got == want
    got_snap = {(r.active_date, r.id) for r in helpdesk.snapshot_active_conversations(spark, sf001).collect()}
    assert got_snap == snap
