"""Streaming call load."""

import json
from datetime import datetime, timezone

from larder.streaming.calls import PAGE_SCHEMA, calls_state, run_call_stream
from larder.streaming.state import VersionedTable


def test_small_files_share_a_micro_batch(spark, tmp_path):
    """Each micro-batch merges the stored calls anew, so their number must not grow with that of the files."""
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))
    for wave in (range(1, 4), range(3, 6)):  # call 3 lands twice
        rows = []
        for i in wave:
            at = datetime(2024, 1, i, 12, tzinfo=timezone.utc)
            body = json.dumps({"calls": [{"id": i, "started_at": int(at.timestamp()), "status": f"from {wave[0]}"}]})
            rows.append((f"landing/calls/{wave[0]}-{i}.json", at.replace(hour=12 + wave[0]), len(body), body))
        spark.createDataFrame(rows, PAGE_SCHEMA).repartition(3, "file_path").write.mode("append").option("maxRecordsPerFile", 1).parquet(landing)
        run_call_stream(spark, landing, state, checkpoint)
    assert len(VersionedTable(spark, state).versions()) == 2
    assert {r.id: r.status for r in calls_state(spark, state).collect()} == {1: "from 1", 2: "from 1", 3: "from 3", 4: "from 3", 5: "from 3"}
