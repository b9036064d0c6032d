"""Merkle manifest of a dataset: one hash for the whole, and a witness for every row.

Rows are leaves, in groups and in order of a key.  Within a group every two neighbours are
hashed into a node (a last one without neighbour alone) until one node is left; the groups'
nodes then grow one more tree in the same way, whose top is the root.

Blocks of ``BLOCK`` aligned leaves are appended one leaf at a time.  While a subtree is open,
its leaves hold witnesses that reach as far as it is built; when the sibling is complete,
the witnesses on both sides are extended.  The tops of all blocks are the leaves of the next,
much shorter append, so no task ever sees more than a block, however large a group is.

A witness has one step per level: the digests that stand before and after the node there.
``fold`` recomputes the root from a leaf and its witness, so a row can be checked without
the rest of the dataset.

Defined results for odd input: a NULL value is written ``-``; NULL is a group like any other
and comes first; NULL keys come first, and rows with equal keys are in order of their leaves;
rows repeated in full are leaves of their own; an empty table gives an empty result.  Columns
that are neither hashed nor kept are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.inputs import broadcast_if_few, let_workers_import
from vigil.session import shared_root

BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
WITNESS = "array<struct<before:string,after:string>>"


def leaf(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(witness: Column) -> Column:
    """The digest of all siblings of a witness, in order."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class OpenSubtrees:
    """A tree under construction: complete subtrees of falling height, whose leaves have partial witnesses."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[tuple[int, int, str]] = []  # height, first leaf, top

    def append(self, digest: str) -> None:
        self._open.append((0, len(self.witnesses), digest))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            self._join()

    def _join(self) -> None:
        """Make the last two subtrees siblings and extend the witnesses of both."""
        _, middle, right = self._open.pop()
        height, first, left = self._open.pop()
        for own in self.witnesses[first:middle]:
            own.append(("", right))
        for own in self.witnesses[middle:]:
            own.append((left, ""))
        self._open.append((height + 1, first, _hash(left, right)))

    def _lift(self) -> None:
        """Hash the last subtree alone, for want of a sibling."""
        height, first, top = self._open.pop()
        for own in self.witnesses[first:]:
            own.append(("", ""))
        self._open.append((height + 1, first, _hash(top)))

    def finish(self, height: int = 0) -> str:
        """Close all subtrees and return the top, at ``height`` at least."""
        while len(self._open) > 1:
            while self._open[-1][0] < self._open[-2][0]:
                self._lift()
            self._join()
        while self._open[0][0] < height:
            self._lift()
        return self._open[0][2]


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in the ``tree``, from 0, and its ``size``; no tree is sorted in one task."""
    dealt = nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        F.col("tree").alias("_tree"), F.col("range").alias("_range"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range"))
    own = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order)) - 1
    placed = dealt.withColumn("own", own).join(broadcast_if_few(counts), same)
    return placed.select("tree", (F.col("own") + F.col("before")).alias("place"), "size", "digest", "row")


def _append_block(rows: pa.Table) -> pa.Table:
    """Witnesses within one block, and the block's top beside its first leaf."""
    rows = rows.sort_by("place")
    tree = OpenSubtrees()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    top = tree.finish(BLOCK_LEVELS if rows.column("size")[0].as_py() > BLOCK else 0)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    steps = pa.array([[{"before": a, "after": b} for a, b in own] for own in tree.witnesses], kind)
    tops = pa.array([top] + [None] * (len(rows) - 1), pa.string())
    return rows.drop_columns(["digest"]).append_column("witness", steps).append_column("top", tops)


def _grow(nodes: DataFrame) -> DataFrame:
    """``tree, place, row, witness, top`` for ``nodes`` (``tree, place, size, digest, row``): witnesses up to the tree's top."""
    let_workers_import(nodes.sparkSession)
    block = F.floor(F.col("place") / BLOCK).alias("block")
    kinds = [f"{name} {nodes.schema[name].dataType.simpleString()}" for name in ("tree", "place", "size", "row")]
    row = F.col("row").cast(nodes.schema["row"].dataType.simpleString())  # all of its fields may be NULL in Arrow
    grown = nodes.select("tree", "place", "size", row.alias("row"), block, "digest").groupBy("tree", "block").applyInArrow(
        _append_block, ", ".join([*kinds, "block bigint", f"witness {WITNESS}", "top string"])
    ).checkpoint()
    tops = grown.where("top IS NOT NULL").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"),
        F.lit(None).cast("string").alias("row"),
    )
    if tops.where("size > 1").isEmpty():
        above = tops.select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("top"))
    else:
        above = _grow(tops)
    above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("witness").alias("more"), F.col("top").alias("_top"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    return grown.join(broadcast_if_few(above), same).select(
        "tree", "place", "row", F.concat("witness", "more").alias("witness"), F.col("_top").alias("top")
    )


def build_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str | Column]) -> DataFrame:
    """``keep`` and ``leaf, subroot, root, witness`` for every row.

    A leaf is the digest of ``columns``; each value of ``group`` has its own tree, in order of the column ``order``.
    """
    shared_root(rows.sparkSession)
    kept = F.struct(*keep, leaf(columns).alias("_leaf")).alias("row")
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), kept).withColumn("digest", F.col("row._leaf"))
    grown = _grow(_numbered(leaves, ["order", "digest"]))
    groups = grown.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"), F.struct("tree", "top").alias("row")
    )
    above = _grow(_numbered(groups, ["order"])).select(
        F.col("row.tree").alias("_tree"), F.col("row.top").alias("subroot"), F.col("witness").alias("more"), F.col("top").alias("root")
    )
    return grown.join(broadcast_if_few(above), F.col("tree").eqNullSafe(F.col("_tree"))).select(
        *(F.col("row")[name].alias(name) for name in leaves.schema["row"].dataType.names[:-1]), F.col("row._leaf").alias("leaf"), "subroot", "root", F.concat("witness", "more").alias("witness")
    )
