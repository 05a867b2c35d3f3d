"""Reports that lie in a folder as files, cut into many small stretches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from larder.sources.text_files import list_files, numbered_lines


@pytest.fixture
def small_stretches(spark):
    """No task reads more than about 100 bytes."""
    for name, value in (("maxPartitionBytes", "100"), ("openCostInBytes", "0")):
        spark.conf.set(f"spark.sql.files.{name}", value)
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def test_line_numbers_over_stretches(spark, tmp_path, small_stretches):
    texts = {"a.csv": [f"line {i}" for i in range(500)], "b.csv": ["", "x" * 1000, "", "é"], "c.txt": ["left out"], "empty.csv": []}
    for name, lines in texts.items():
        Path(tmp_path, name).write_bytes("".join(f"{x}\r\n" for x in lines).encode())
    files = list_files(spark, str(tmp_path), "*.csv")
    assert {(r.file_path.rpartition("/")[2], r.length > 0) for r in files.collect()} == {("a.csv", True), ("b.csv", True)}
    assert list_files(spark, str(tmp_path), since=datetime(2100, 1, 1)).count() == 0
    lines = numbered_lines(spark, [r.file_path for r in files.collect()])
    assert lines.rdd.getNumPartitions() >= 1 and spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
    got = sorted((r.file_path.rpartition("/")[2], r.line_no, r.line) for r in lines.collect())
    assert got == [(name, i, x) for name in ("a.csv", "b.csv") for i, x in enumerate(texts[name])]
