"""Calendar days of epoch-second timestamps, computed in UTC whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts_col="time_stamp") -> Column:
    """Epoch seconds -> integer yyyyMMdd of the UTC calendar date."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    d = F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_start(day: int) -> int:
    """Epoch second at which UTC day ``yyyyMMdd`` starts."""
    d = dt.date(day // 10000, day // 100 % 100, day % 100)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def before_day(day: int, ts_col: str = "time_stamp") -> Column:
    """Rows whose UTC day is before ``day``; stated on raw seconds so Parquet can skip row groups."""
    return F.col(ts_col) < F.lit(day_start(day))


def on_day(day: int, ts_col: str = "time_stamp") -> Column:
    start = day_start(day)
    return (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(start + SECONDS_PER_DAY))


def up_to_day(day: int, ts_col: str = "time_stamp") -> Column:
    """Rows whose UTC day is at most ``day``."""
    return F.col(ts_col) < F.lit(day_start(day) + SECONDS_PER_DAY)
