"""Time helpers. Operational times are epoch seconds (long); the CRM boundary uses epoch ms."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def day_epoch_ms(ts) -> Column:
    """Midnight (UTC) of the day of a timestamp or date, as epoch milliseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400000)


def epoch_day_ms(c) -> Column:
    """Midnight of the UTC day of an epoch-seconds value, as epoch ms, with no timestamp hop."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / DAY).cast("long") * F.lit(86400000)


def epoch_date(c) -> Column:
    """UTC date of an epoch-seconds value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(c / DAY).cast("int"))


def hour_floor_epoch(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / 3600).cast("long") * 3600


def to_epoch(dt: datetime) -> int:
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())


def hour_floor(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def midnight(dt: datetime) -> datetime:
    return dt.replace(hour=0, minute=0, second=0, microsecond=0)


def month_start(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")
