"""Previous row of the same key in a total order, without one task per key.

``F.lag(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key
to one task, so one very active account (or a shared service identity) becomes a
single-task bottleneck.  ``previous_in_order`` splits each key's rows into time
buckets and stitches bucket boundaries:

1. rows are shuffled and sorted once, by (key, bucket).  ``lag`` gives every row but the
   first of its bucket the row before it;
2. the first and last rows of all buckets, at most two per key and bucket, go through a
   second window by key, where the first row of a bucket finds the last row of the
   key's previous non-empty bucket.

Both steps read the same shuffled rows.  The result equals a per-key ``lag`` in the order
``ts`` (NULLs last) then ``tiebreak`` columns (each ascending, NULLs last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(ts: str, tiebreak: Sequence[str]) -> Column:
    """A struct whose natural ordering is ``ts`` then ``tiebreak``, each ascending with NULLs last."""
    fields = []
    for i, c in enumerate([ts, *tiebreak]):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def time_bucket(ts: str, bucket_seconds: int) -> Column:
    """Whole ``bucket_seconds`` periods since 1970 for a naive timestamp; NULL stays NULL."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("long")


def last_in_bucket(df: DataFrame, keys: Sequence[str], bucket: str, ts: str, tiebreak: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """Per (keys, bucket): the ``carry`` values of the bucket's last row in order, as struct ``_last``."""
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    return df.groupBy(*keys, bucket).agg(F.max_by(carried, _order_struct(ts, list(tiebreak))).alias("_last"))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = 86_400,
    bucket_col: str | None = None,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    Rows are ordered by ``ts`` (NULLs last) then ``tiebreak``; the first row of a
    key gets NULLs.  Rows keep all their columns; rows with NULL keys are treated as
    one more key.  Identical rows are adjacent, so the second sees the first.

    ``bucket_col`` names an existing column to use as the time bucket instead of
    ``bucket_seconds`` periods; it must order like ``ts`` (rows with NULL ``ts`` in
    the last bucket).  ``prior`` (keys + struct ``_last`` of the carried columns)
    supplies, per key, the last row before all of ``df``'s rows, for callers that
    process a suffix of a longer history.
    """
    keys, carry = list(keys), list(carry)
    found = [prefix + c for c in carry]
    bucket = F.col(bucket_col) if bucket_col else time_bucket(ts, bucket_seconds)
    within = Window.partitionBy(*keys, "_bk").orderBy(*[F.col(c).asc_nulls_last() for c in [ts, *tiebreak]])
    rows = df.withColumn("_bk", bucket).select(
        "*",
        *[F.lag(c).over(within).alias(prefix + c) for c in carry],
        F.lag(F.lit(True)).over(within).isNull().alias("_opens"),
        F.lead(F.lit(True)).over(within).isNull().alias("_closes"),
    )

    edges = rows.where("_opens OR _closes").drop(*found, "_closes").withColumn("_earlier", F.lit(False))
    if prior is not None:
        before = prior.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carry],
                              F.lit(False).alias("_opens"), F.lit(True).alias("_earlier"))
        edges = edges.unionByName(before, allowMissingColumns=True)
    across = Window.partitionBy(*keys).orderBy(
        F.col("_earlier").desc(), F.col("_bk").asc_nulls_last(), F.col("_opens").desc()
    )
    opening = edges.select("*", *[F.lag(c).over(across).alias(prefix + c) for c in carry]).where("_opens")
    columns = [*df.columns, *found]
    return rows.where("NOT _opens").select(*columns).unionByName(opening.select(*columns))
