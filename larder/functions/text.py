"""Text, postcode and money helpers shared by the CRM jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of Spain treated as Spanish when validating postcodes.
SPAIN_NAMES = ("España", "Spain")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(n, width: int) -> Column:
    """Pad an integer by adding 10**width and keeping the last ``width`` characters.

    Unlike lpad, an overflowing value keeps its last digits (1234567 -> 234567 for width 6).
    """
    s = (F.lit(10 ** width).cast("long") + _c(n).cast("long")).cast("string")
    return F.substring(s, -width, width)


def _try_int(c: Column) -> Column:
    t = F.trim(c)
    # Plain optional sign and digits only; anything else (decimals, dashes, letters) is not an integer.
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def normalize_postcode(value, country) -> Column:
    """Normalise a postcode for its country.

    Romania: six digits (zero-padded, overflow keeps the last six). Spain / España: null when empty,
    without four consecutive digits, containing a letter, not an integer, or outside 1000..99999;
    else five digits. Any other country (null counts as ''): unchanged.
    """
    v = _c(value)
    ctry = F.coalesce(_c(country), F.lit(""))
    n = _try_int(v)
    spanish = ctry.isin(*SPAIN_NAMES)
    return (
        F.when(ctry == "Romania", F.when(n.isNotNull(), zero_pad(n, 6)))
        .when(~spanish, v)
        .when(v == "", F.lit(None))
        .when(~v.rlike("[0-9]{4}"), F.lit(None))
        .when(F.lower(v).rlike("[a-z]"), F.lit(None))
        .when(n.isNull(), F.lit(None))
        .when((n < 1000) | (n > 99999), F.lit(None))
        .otherwise(zero_pad(n, 5))
        .cast("string")
    )


def full_name(name, surname) -> Column:
    """Name and surname joined by a space, nulls as '', trimmed."""
    return F.trim(F.concat(F.coalesce(_c(name), F.lit("")), F.lit(" "), F.coalesce(_c(surname), F.lit(""))))


def picture_url(base: str, picture) -> Column:
    """base + first two characters + '/' + file name; a null file gives null."""
    p = _c(picture)
    return F.concat(F.lit(base), F.substring(p, 1, 2), F.lit("/"), p)


def strip_text(c, needle: str) -> Column:
    return F.replace(_c(c), F.lit(needle), F.lit(""))
