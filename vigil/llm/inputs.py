"""Readers, held-out folds and bounded samples shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_OUT_FOLD = 1
FOLDS = 3


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def let_workers_import(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the machine that the driver runs on.

    Workers elsewhere need it installed or sent along (``--py-files``).
    """
    paths = spark.sparkContext.environment
    here = str(Path(__file__).resolve().parents[2])
    known = [path for path in paths.get("PYTHONPATH", "").split(os.pathsep) if path]
    if here not in known:
        paths["PYTHONPATH"] = os.pathsep.join([*known, here])


def map_batches(
    rows: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``rows.mapInArrow`` for functions of this package."""
    let_workers_import(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from convert(batches)
        pa.default_memory_pool().release_unused()  # the worker may wait for its next task for long

    return rows.mapInArrow(run, schema)


def broadcast_if_few(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows`` of a few short columns, marked for a broadcast join if there are ``most`` of them at most."""
    return F.broadcast(rows) if rows.count() <= most else rows


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no model may learn from; a NULL id is not held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of ``key`` so that every run picks the same ones."""
    count = rows.count()
    if count <= most:
        return rows
    buckets = 1_000_000
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(buckets)) < int(buckets * most / count))


def one_label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` with repeated rows merged; contradicting or NULL labels are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where("label = _most").drop("_most")
    )
