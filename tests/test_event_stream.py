"""The event stream against the same rule applied landing by landing. All events are made up."""

import json
import random
from datetime import datetime, timedelta

from larder.streaming.events import DELAY_MS, PAGE_SCHEMA, dedup_output, run_event_dedup


def plain(landings):
    newest, kept, out = None, set(), []
    for events in landings:
        for e in sorted(events, key=lambda e: e["id"]):
            key = (e["created"], e["recipient"], e["type"], e["emailCampaignId"])
            if key not in kept and (newest is None or e["created"] > newest - DELAY_MS):
                kept.add(key)
                out.append((e["created"], e["id"], *key[1:]))
        newest = max([e["created"] for e in events] + [newest or 0]) if events else newest
    return sorted(out, key=repr)


def test_stream_equals_the_rule_for_any_batches(spark, tmp_path):
    r = random.Random(8)
    landings = []
    for k in range(30):
        landings.append([{"created": 3_600_000 * (k + r.randrange(-7, 2)) + 3_600_000 * 50, "id": f"{k:02}-{i}", "recipient": r.choice(["a", "b", None]), "type": "OPEN",
                          "emailCampaignId": r.choice([1, None])} for i in range(r.choice([0, 3, 8]))])
    pages = [(f"landing/email_events/{k}.json", datetime(2024, 1, 1) + timedelta(hours=k), 1, json.dumps({"events": e})) for k, e in enumerate(landings)]
    for per_batch in (4, 30):
        base = f"{tmp_path}/{per_batch}"
        for wave in (pages[:13], pages[13:]):
            for at in range(0, len(wave), per_batch):
                spark.createDataFrame(wave[at:at + per_batch], "file_path string, landed_at timestamp, length long, body string").coalesce(1).write.mode("append").parquet(f"{base}/landing")
                run_event_dedup(spark, f"{base}/landing", f"{base}/events", f"{base}/checkpoint")
        got = sorted((tuple(x) for x in dedup_output(spark, f"{base}/events").collect()), key=repr)
        assert got == plain(landings)


def test_events_of_a_day_share_a_file(spark, tmp_path):
    """Made-up events of every hour of two days, in one landed page."""
    events = [{"created": 1706659200000 + h * 3600000, "id": str(h), "recipient": "a@example.invalid", "type": "OPEN", "emailCampaignId": 1} for h in range(48)]
    body = json.dumps({"events": events})
    page = [("landing/email_events/1.json", datetime(2024, 2, 2), len(body), body)]
    spark.createDataFrame(page, PAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    run_event_dedup(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert dedup_output(spark, str(tmp_path / "out")).count() == 48
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2
