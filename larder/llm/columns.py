"""Add columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from larder.llm.words import chunks


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], schema: str,
                text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``compute`` makes from each piece of a batch.

    A column of ``df`` with the name of a new one gives way to it. ``drop`` leaves columns behind in
    the Python worker, which saves sending them back.
    """
    new = StructType.fromDDL(schema)
    gone = {x.lower() for x in (*new.names, *drop)}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *compute(batch)], names=names)

    return df.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in kept] + new.fields))
