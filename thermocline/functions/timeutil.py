"""Wall-clock and instant conversions (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocline.functions.numeric import col_


def local_wall(ts: str | Column, tz: str | Column) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz`` as timestamp_ntz."""
    return F.from_utc_timestamp(col_(ts), col_(tz)).cast("timestamp_ntz")


def instant_of_wall(wall: str | Column, tz: str | Column) -> Column:
    """Instant of wall time ``wall`` in zone ``tz``; the earlier offset when repeated."""
    return F.to_utc_timestamp(col_(wall).cast("timestamp"), col_(tz))


def local_midnight(d: str | Column, tz: str | Column) -> Column:
    """Instant of local 00:00:00 of date ``d`` in zone ``tz``."""
    return instant_of_wall(col_(d).cast("timestamp_ntz"), tz)


def iso_instant(text: str | Column) -> Column:
    """An ISO-8601 instant text (``Z`` or offset) as a timestamp, NULL if unparsable."""
    return F.try_to_timestamp(col_(text))


def hour_ceiling(ts: str | Column) -> Column:
    """The whole hour H with ts in (H - 1 hour, H]."""
    t = col_(ts)
    floor = F.date_trunc("hour", t)
    return F.when(floor == t, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))
