"""CSV cells of any length and order. All names and contacts are made up for the test."""

from datetime import datetime
from larder.sources import reports as R

AT = datetime(2024, 1, 1)


def files(spark, *contents, folder="applicants"):
    rows = [(f"reports/{folder}/{i}.csv", AT, len(c), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, length long, content string")


def test_types_are_inferred_from_every_cell(spark):
    text = "whole,number,day,time,text,none,late\n" + "1,2.5,2024-01-31,2024-01-31 10:00:00,a,,5\n" * 3000 + "-7,1,2024-02-29,2024-01-31,1,,x\n"
    got = {r.column_name: (r.column_type, r.filled) for r in R.inferred_types(R.headed_records(files(spark, text)), ["file_path"]).collect()}
    assert got == {"whole": ("bigint", 3001), "number": ("double", 3001), "day": ("date", 3001), "time": ("timestamp", 3001),
                   "text": ("string", 3001), "none": ("string", 0), "late": ("string", 3001)}
