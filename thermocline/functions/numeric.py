"""Exact rounding and unit conversions as Spark column expressions.

Three roundings appear in the source systems and each is kept where it was
used: half away from zero on exact decimals (model statistics), half to even
(whole degrees Celsius, cents), and ``x + 0.5`` either floored (sensor °F) or
truncated toward zero (official °F).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal carrier for temperatures given in tenths of a degree.
TEMP_DECIMAL = "decimal(12,4)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """A double temperature as an exact decimal (its shortest decimal text)."""
    return col_(c).cast(TEMP_DECIMAL)


def round2(c: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places, as a double."""
    return F.round(c, 2).cast("double")


def div_half_away(num: str | Column, den: str | Column) -> Column:
    """Integer ``num / den`` rounded half away from zero (``den`` > 0)."""
    n, d = col_(num).cast("long"), col_(den).cast("long")
    q = F.floor((F.abs(n) * 2 + d) / (d * 2)).cast("long")
    return F.when(n < 0, -q).otherwise(q)


def hundredths(c: str | Column) -> Column:
    """An exact decimal with at most 2 places as a long count of hundredths."""
    return (col_(c) * 100).cast("long")


def from_hundredths(c: str | Column) -> Column:
    """Hundredths back to a double with 2 decimals (division is correctly rounded)."""
    return col_(c).cast("double") / F.lit(100.0)


def c_to_f_exact(c: str | Column) -> Column:
    """°C to °F in exact decimal arithmetic, rounded half away from zero to 2 places."""
    return round2(exact(c) * 9 / 5 + 32)


def official_f(c: str | Column) -> Column:
    """Whole °F of an official observation: ``c*9/5 + 32 + 0.5`` truncated toward zero."""
    v = col_(c).cast("double")
    return (v * 9.0 / 5.0 + 32.0 + 0.5).cast("int")


def sensor_f(c: str | Column) -> Column:
    """Whole °F of a sensor reading: ``floor(c*9/5 + 32 + 0.5)`` in double precision."""
    v = col_(c).cast("double")
    return F.floor(v * 9.0 / 5.0 + 32.0 + 0.5).cast("int")


def whole_c(c: str | Column) -> Column:
    """Whole °C, half to even."""
    return F.bround(col_(c), 0).cast("int")


def cents(dollars_text: str | Column) -> Column:
    """Whole cents from decimal dollar text, half to even; empty or bad text is NULL."""
    d = F.trim(col_(dollars_text)).try_cast("decimal(24,8)")
    return F.bround(d * 100, 0).try_cast("int")


def mid_cents(bid: str | Column, ask: str | Column, last: str | Column) -> Column:
    """Bid/ask midpoint in cents, half to even, else the last price."""
    b, a = col_(bid), col_(ask)
    mid = F.bround((b + a).cast("decimal(12,1)") / 2, 0).cast("int")
    return F.when(b.isNotNull() & a.isNotNull(), mid).otherwise(col_(last))
