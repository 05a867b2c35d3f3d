"""Landed report files (CSV text with preambles or several sections) as typed rows.

Each report file is one row of ``report_file`` (path, landing time, size, content). Lines are
numbered inside the row with ``posexplode``, so skipping a file's preamble or finding its last
section needs no shuffle and no sort: every step is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_MARKER = "# Fecha de inicio"


def feed_of(path: Column) -> Column:
    f = F.regexp_extract(path, r"^reports/([^/]+)/", 1)
    return F.when(f != "", f)


def files(report_file: DataFrame) -> DataFrame:
    """Distinct report file versions with their feed folder."""
    return report_file.select("file_path", "landed_at", "length", "content").distinct() \
        .withColumn("feed", feed_of(F.col("file_path")))


def split_lines(content: Column) -> Column:
    return F.split(content, "\r?\n")


def lines(df: DataFrame) -> DataFrame:
    """One row per line: the file columns plus ``line_no`` (from 0) and ``line``."""
    return df.select(*[c for c in df.columns if c != "content"],
                     F.posexplode(split_lines(F.col("content"))).alias("line_no", "line"))


def not_blank(line: Column) -> Column:
    return F.trim(line) != ""


def parse_fields(line: Column, names: list[str]) -> Column:
    """Parse one CSV line (double-quote quoting) into a struct of string fields named ``names``
    plus ``__ok`` (exactly len(names) fields). An empty cell is null."""
    schema = ", ".join(f"`f{i}` STRING" for i in range(len(names) + 1))
    parsed = F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"', "nullValue": "",
                                       "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"})
    # Field count: separators outside quoted sections, plus one.
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    ok = F.size(F.split(unquoted, ",", -1)) == len(names)
    fields = [F.when(parsed[f"f{i}"] != "", parsed[f"f{i}"]).alias(n) for i, n in enumerate(names)]
    return F.struct(*fields, ok.alias("__ok"))


def section_bounds(df: DataFrame) -> DataFrame:
    """Add ``__last_marker`` (line number of the last section marker, null if none) and
    ``__first_date`` (the yyyyMMdd date on the first marker line)."""
    arr = split_lines(F.col("content"))
    marks = F.transform(arr, lambda x, i: F.when(x.startswith(SECTION_MARKER), i))
    first = F.array_min(marks)
    first_line = F.try_element_at(arr, first + 1)
    return (df.withColumn("__last_marker", F.array_max(marks))
            .withColumn("__first_date", F.try_to_date(F.regexp_extract(first_line, r"(\d{8})", 1), "yyyyMMdd")))


# What line breaks and commas inside quotes are while a file is cut; the mark itself is the first.
MARK = "\x01"
MASKED = {MARK: f"{MARK}0", "\n": f"{MARK}1", "\r": f"{MARK}2", ",": f"{MARK}3"}


def masked_records(content: Column) -> Column:
    """The CSV records of a file. A line break inside quotes belongs to the record and is masked in it,
    as are commas there. Every other piece between two quotes is inside of them, whatever the quotes
    stand for."""
    def mask(piece: Column, i: Column) -> Column:
        inside = piece
        for text, masked in MASKED.items():
            inside = F.replace(inside, F.lit(text), F.lit(masked))
        return F.when(i % 2 == 1, inside).otherwise(F.replace(piece, F.lit(MARK), F.lit(MASKED[MARK])))

    return split_lines(F.array_join(F.transform(F.split(content, '"', -1), mask), '"'))


def quoted_records(df: DataFrame) -> DataFrame:
    """One row per CSV record: the file columns plus ``record_no`` (from 0) and the masked ``record``."""
    return df.select(*[c for c in df.columns if c != "content"], F.posexplode(masked_records(F.col("content"))).alias("record_no", "record"))


def headed_records(df: DataFrame) -> DataFrame:
    """One row per CSV record after the first that is not blank: the file columns, ``record_no`` and
    ``cells``, a map from the names in the first record, without space around them, to the record's
    cells. A record may lack cells; of repeated names the first counts, and cells without one are left out."""
    lines = df.withColumn("__lines", masked_records(F.col("content"))).withColumn(
        "__names", F.transform(quoted_cells(F.get("__lines", F.lit(0))), lambda n: F.coalesce(F.trim(n), F.lit(""))))
    rows = lines.select(*[c for c in df.columns if c != "content"], "__names", F.posexplode("__lines").alias("record_no", "record")) \
        .where((F.col("record_no") > 0) & not_blank(F.col("record")))
    names = F.array_distinct("__names")
    cells = F.transform(names, lambda n: F.get("__cells", (F.array_position("__names", n) - 1).cast("int")))
    return rows.withColumn("__cells", quoted_cells(F.col("record"))).withColumn("cells", F.map_from_arrays(names, cells)) \
        .drop("__names", "__cells", "record")


#: Types that a column of text can have, narrowest first.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp", "string")


def inferred_types(records: DataFrame, by: list[str]) -> DataFrame:
    """Type of every named column of ``headed_records``, over all files with equal values of ``by``: the
    first of ``INFERRED_TYPES`` that every filled cell can take, and ``string`` if none is filled. Adds
    ``column_name``, ``column_type``, and the numbers of ``filled`` cells and of ``records``."""
    cells = records.select(*by, F.explode("cells").alias("column_name", "cell"))
    fits = {t: F.bool_and(F.col("cell").try_cast(t).isNotNull()).alias(t) for t in INFERRED_TYPES[:-1]}
    found = cells.groupBy(*by, "column_name").agg(
        *[f if t != "date" else F.bool_and(F.col("cell").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("cell").try_cast("date").isNotNull()).alias(t) for t, f in fits.items()],
        F.count("cell").alias("filled"), F.count("*").alias("records"))
    kind = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in INFERRED_TYPES[:-1]], F.lit("string"))
    return found.select(*by, "column_name", kind.alias("column_type"), "filled", "records")


def plain_text(masked: Column) -> Column:
    """Text with its masked characters back in place."""
    for text, mask in reversed(MASKED.items()):
        masked = F.replace(masked, F.lit(mask), F.lit(text))
    return masked


def quoted_cells(record: Column) -> Column:
    """Cells of a record of ``quoted_records``, without their quotes; an empty cell is null."""
    def cell(x: Column) -> Column:
        inner = F.replace(F.regexp_extract(x, '(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        return F.nullif(plain_text(F.when(x.startswith('"') & x.endswith('"'), inner).otherwise(x)), F.lit(""))

    return F.transform(F.split(record, ",", -1), cell)
