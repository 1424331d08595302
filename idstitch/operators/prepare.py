"""Lookback window over observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """Pin the end of the window once per run; default today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def lookback_cutoff(as_of: dt.date | str | None, window_days: int) -> dt.date:
    return resolve_as_of(as_of) - dt.timedelta(days=int(window_days))


def filter_lookback(pairs: DataFrame, window_days: int = 720, as_of=None) -> DataFrame:
    """Keep observations dated on or after ``as_of - window_days``.

    The bound is a whole date, inclusive; there is no upper bound, so rows
    after ``as_of`` stay. NULL times drop out. The predicate is written on
    the raw column, so Catalyst pushes it into the Parquet scan.
    """
    cutoff = lookback_cutoff(as_of, window_days)
    start = F.lit(f"{cutoff.isoformat()} 00:00:00").cast("timestamp_ntz")
    return pairs.where(F.col("observed_at") >= start)
