import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions import haversine_km, outside_shift, robust_z_score, whole_days


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((3.1390, 101.6869), (52.3676, 4.9041), 10190.039),
        ((0.0, 0.0), (0.0, 1.0), 111.195),
        ((0.0, 0.0), (0.0, 180.0), 20015.087),
        ((10.0, 10.0), (10.0, 10.0), 0.0),
    ],
)
def test_haversine(spark, a, b, km):
    got = one(spark, haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])))
    assert got == pytest.approx(km, abs=1e-3)


def test_haversine_null_stays_null(spark):
    null = F.lit(None).cast("double")
    assert one(spark, haversine_km(null, F.lit(0.0), F.lit(0.0), F.lit(180.0))) is None


def test_distance_is_symmetric(spark):
    ab = one(spark, haversine_km(F.lit(12.5), F.lit(-70.0), F.lit(-33.0), F.lit(151.0)))
    ba = one(spark, haversine_km(F.lit(-33.0), F.lit(151.0), F.lit(12.5), F.lit(-70.0)))
    assert ab == pytest.approx(ba, rel=1e-12)


def test_whole_days_floors_24_hour_periods(spark):
    as_of = F.lit(dt.datetime(2025, 12, 31, 8, 0)).cast("timestamp_ntz")
    assert one(spark, whole_days(F.lit(dt.datetime(2025, 12, 30, 8, 0)).cast("timestamp_ntz"), as_of)) == 1
    assert one(spark, whole_days(F.lit(dt.datetime(2025, 12, 29, 20, 0)).cast("timestamp_ntz"), as_of)) == 1
    assert one(spark, whole_days(F.lit(dt.datetime(2025, 12, 31, 20, 0)).cast("timestamp_ntz"), as_of)) == -1


@pytest.mark.parametrize(
    "hour, start, end, expected",
    [(8, 9, 17, True), (9, 9, 17, False), (16, 9, 17, False), (17, 9, 17, True), (23, 22, 6, True),
     (3, 22, 6, True), (None, 9, 17, False), (3, None, None, False)],
)
def test_outside_shift(spark, hour, start, end, expected):
    expr = outside_shift(F.lit(hour).cast("int"), F.lit(start).cast("int"), F.lit(end).cast("int"))
    assert one(spark, expr) is expected


def test_robust_z_is_signed(spark):
    assert one(spark, robust_z_score(F.lit(10), F.lit(14.0), F.lit(2.0))) == pytest.approx(-1.349)
