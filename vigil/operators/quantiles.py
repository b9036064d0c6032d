"""Exact and approximate group quantiles that hold no group in one task.

``F.percentile`` / ``F.median`` keep every distinct value of a group in one hash map and
merge a group's maps in a single task.  One employee or one global cut-off over billions
of rows would then sit in one executor's memory.  ``exact_group_quantile`` finds the two
order statistics around position ``q * (n - 1)`` in two steps instead, whatever the size
of a group:

1. equal values are counted, and the counts are summed per group and bucket of
   ``2 ** BUCKET_BITS`` neighbouring values.  Running sums over this small table tell which
   bucket holds the wanted positions (two buckets at most);
2. running sums over the values of those buckets alone give the order statistics.

Values are shuffled by group and value or by group and bucket, never by group alone, so a
hot group is spread over many tasks.  Values must be integral (``LongType``); callers scale
fixed-point values (cents) or use the doubled-deviation trick for MAD.  The result is linear
interpolation between the two order statistics, as in pandas, DuckDB ``quantile_cont`` and
Spark ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shared_root

BUCKET_BITS = 20


def _counted(df: DataFrame, keys: Sequence[str], value: str, weight: str | None) -> DataFrame:
    """``keys, _b, _v, _w``: values with their bucket and multiplicity; NULL keys and values are left out."""
    rows = df.dropna(subset=[*keys, value]).select(
        *keys, F.col(value).cast("long").alias("_v"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w")
    )
    if not weight:
        shared_root(df.sparkSession)
        rows = rows.groupBy(*keys, "_v").agg(F.sum("_w").alias("_w")).checkpoint()
    return rows.where("_w > 0").withColumn("_b", F.shiftright("_v", BUCKET_BITS))


def _order_statistics(counted: DataFrame, keys: Sequence[str], q: float) -> DataFrame:
    """``keys, n, q_lo, q_hi`` per group."""
    group = Window.partitionBy(*keys)
    upto = Window.unboundedPreceding, Window.currentRow
    position = F.lit(q) * (F.col("n") - 1).cast("double")
    buckets = (
        counted.groupBy(*keys, "_b").agg(F.sum("_w").alias("_c"))
        .select(*keys, "_b", F.sum("_c").over(group.orderBy("_b").rowsBetween(*upto)).alias("_end"), "_c",
                F.sum("_c").over(group).alias("n"))
        .select(*keys, "_b", "n", "_end", (F.col("_end") - F.col("_c")).alias("_start"),
                F.floor(position).alias("_k_lo"), F.ceil(position).alias("_k_hi"))
        .where("_start <= _k_hi AND _k_lo < _end").drop("_end")
    )
    by_value = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(*upto)
    ranked = counted.join(buckets, [*keys, "_b"]).withColumn("_end", F.col("_start") + F.sum("_w").over(by_value))
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("_end") > F.col("_k_lo"), F.col("_v"))).alias("q_lo"),
        F.min(F.when(F.col("_end") > F.col("_k_hi"), F.col("_v"))).alias("q_hi"),
    )


def exact_group_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, weight: str | None = None
) -> DataFrame:
    """Exact linearly interpolated ``q`` quantile of ``value`` per group of ``keys``.

    ``df`` may be pre-aggregated: ``weight`` names a column of row multiplicities.
    NULL keys and values are skipped; groups with no non-null value are absent.
    Returns ``keys + [n, q_lo, q_hi, quantile]`` where ``q_lo``/``q_hi`` are the order
    statistics at ``floor``/``ceil`` of ``q * (n - 1)`` (0-based).
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    by = list(keys) or ["_g"]
    found = _order_statistics(_counted(df if keys else df.withColumn("_g", F.lit(0)), by, value, weight), by, q)
    position = F.lit(q) * (F.col("n") - 1).cast("double")
    between = (position - F.floor(position)) * (F.col("q_hi") - F.col("q_lo")).cast("double")
    return found.select(*keys, "n", "q_lo", "q_hi", (F.col("q_lo").cast("double") + between).alias("quantile"))


def exact_group_median_mad(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Exact median and unscaled median absolute deviation of an integral column per group.

    Deviations from a median that may end in .5 stay integral by doubling:
    ``|2v - (q_lo + q_hi)|``.  Medians reach the values by group and bucket, which keeps
    a hot group spread out.  Returns ``keys + [median, mad]`` for groups with at least one
    non-null value.
    """
    shared_root(df.sparkSession)
    counted = _counted(df, keys, value, weight)
    centre = _order_statistics(counted, keys, 0.5).select(*keys, (F.col("q_lo") + F.col("q_hi")).alias("_two_m")).checkpoint()
    centres = counted.select(*keys, "_b").distinct().join(centre, list(keys))
    away = counted.join(centres, [*keys, "_b"]).select(
        *keys, F.abs(F.col("_v") * 2 - F.col("_two_m")).alias("_v"), "_w"
    ).withColumn("_b", F.shiftright("_v", BUCKET_BITS))
    spread = _order_statistics(away, keys, 0.5)
    return centre.join(spread, list(keys)).select(
        *keys, (F.col("_two_m") / 2.0).alias("median"), ((F.col("q_lo") + F.col("q_hi")) / 4.0).alias("mad")
    )


def approx_group_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile per group with Spark's mergeable GK sketch.

    The sketch has bounded size per group (``accuracy`` sets the rank error,
    about ``1 / accuracy``), so partial aggregates merge without holding a group's
    values.  The result is an element of the data, not an interpolation.
    """
    return df.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), F.lit(q), F.lit(accuracy)).alias("quantile")
    )
