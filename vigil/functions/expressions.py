"""Column expressions shared by the analyses.

All are native Spark expressions, so they stay inside whole-stage code generation.
Functions take and return ``Column`` objects; none triggers a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """A double with NaN replaced by NULL (NaN would otherwise compare above every number)."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def haversine_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere.

    ``a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)``, capped at 1 so rounding
    near antipodes cannot produce NaN; the cap keeps NULL as NULL (unlike ``least``).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    capped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(capped))


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def travel_speed_kmh(distance_km: ColumnOrName, hours: ColumnOrName, eps_hours: float = 0.0001) -> Column:
    """``km / (hours + eps)``; eps is added on every row so simultaneous logins stay finite."""
    return _col(distance_km) / (_col(hours) + F.lit(eps_hours))


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Floor of elapsed 24-hour periods from ``start`` to ``end`` (negative when ``end`` is earlier).

    A calendar-day difference would count a partial day as a whole one.
    """
    micros = elapsed_micros(start, end)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def midnight(date_col: ColumnOrName) -> Column:
    """A DATE as the naive timestamp of its midnight."""
    return _col(date_col).cast("timestamp_ntz")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Wall-clock hour 0-23 of a naive timestamp."""
    return F.hour(_col(ts)).cast("int")


def outside_shift(hour: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """``hour < start OR hour >= end``: the shift is ``[start, end)``.

    With ``start > end`` (a night shift read literally) every hour is outside.  Any
    NULL input gives false.
    """
    h = _col(hour)
    return F.coalesce((h < _col(start)) | (h >= _col(end)), F.lit(False))


def robust_z_score(value: ColumnOrName, median: ColumnOrName, mad: ColumnOrName,
                   consistency: float = 0.6745) -> Column:
    """Signed ``(0.6745 * (value - median)) / mad``."""
    return (F.lit(consistency) * (_col(value).cast("double") - _col(median))) / _col(mad)


def mad_with_fallback(mad: ColumnOrName, fallback: float = 1e9) -> Column:
    """Replace a zero or missing MAD so a flat history does not divide by zero."""
    m = _col(mad)
    return F.when(m.isNull() | (m == 0), F.lit(float(fallback))).otherwise(m)


def is_true(c: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(c, F.lit(False))


def first_label(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule that holds, else ``default``; never NULL."""
    expr = None
    for cond, label in rules:
        expr = F.when(is_true(cond), F.lit(label)) if expr is None else expr.when(is_true(cond), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def naive_timestamp(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a Python datetime or text, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_values(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Exact membership test; NULL gives false."""
    return is_true(_col(c).isin(*list(values)))
