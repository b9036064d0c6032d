"""Join helpers for fact tables with NULL or hot keys.

In a shuffle join every row with a NULL key hashes to the same partition, and a hot
key does too.  ``left_join_on_key`` leaves both to adaptive execution, which either
broadcasts a small right side after measuring it or splits the skewed partition, and so
reads the facts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``facts LEFT JOIN dim USING (key)`` with exact key matching; NULL keys match nothing.

    Output columns: all of ``facts`` in order, then the other columns of ``dim``.
    A key on ``k`` rows of ``dim`` repeats the fact row ``k`` times.
    """
    dim_cols = [c for c in dim.columns if c != key]
    return facts.join(dim.where(F.col(key).isNotNull()), key, "left").select(*facts.columns, *dim_cols)


def mark_membership(facts: DataFrame, keys: DataFrame, key: str, flag: str,
                    facts_keys_not_null: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``key`` occurs in ``keys`` (never NULL).

    ``keys`` is reduced to distinct values first, so the join cannot multiply rows.
    ``facts_keys_not_null`` skips the branch for NULL keys when the caller has
    already filtered them out.
    """
    marks = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = facts.where(F.col(key).isNotNull()).join(marks, key, "left")
    if facts_keys_not_null:
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*facts.columns, flag)
    others = facts.where(F.col(key).isNull()).withColumn(flag, F.lit(False))
    cols = facts.columns + [flag]
    return (
        joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .select(*cols)
        .unionByName(others.select(*cols))
    )
