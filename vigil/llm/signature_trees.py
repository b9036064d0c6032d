"""N-gram Jaccard join: texts whose shingle sets are alike, found by trees of token bitmaps.

1. Every text becomes the set of its five-word shingles; equal sets are merged, so copies
   cost nothing further on.
2. Min-hash keys deal sets that could be alike into candidate groups.  Two sets miss each
   other in all ``KEYS`` keys about four times in 1,000,000,000 at a similarity of exactly
   0.8, and far less often above it.
3. Each group is joined exactly.  Its sets are the leaves of a tree whose nodes hold the
   OR of the bitmaps below them and the range of set sizes.  Pairs of nodes are visited
   from the root down and dropped when even their greatest possible overlap is too small,
   or when all their sets are linked already.  Leaf pairs that are left are compared exactly.

A group too large for one task is dealt into parts.  Each part is joined with the group's
leading set; only sets that did not end up with the leader are then compared with the other
parts, block by block.  No pairs of a whole group are formed and no link is given up.

Defined results for odd input: a NULL, empty or blank text has no shingles, is its own
component and links with nothing; a text of fewer than five words is one shingle; a row
without ``doc_id`` gets no component; repeated rows get equal results; an empty table gives
an empty result.  Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import broadcast_if_few, let_workers_import, map_batches, read_corpus_table
from vigil.llm.shingles import in_pieces, mix, words_of
from vigil.operators.components import connected_components
from vigil.session import shared_root

LEAST_PERCENT = 80
KEYS = 64
HASHES_PER_KEY = 6
#: Shingles in one part of a candidate group.
PART_SHINGLES = 3_000_000
FANOUT = 16

_random = np.random.default_rng(5)
#: Every key has min-hashes of its own: keys that shared some would miss the same sets together.
HASH_FACTORS = _random.integers(1, 2**63, KEYS * HASHES_PER_KEY, "uint64") * np.uint64(2) + np.uint64(1)
KEY_FACTORS = _random.integers(1, 2**63, (KEYS, HASHES_PER_KEY), "uint64") * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, ends = words_of(texts).shingles()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        own = np.sort(hashes[a:b])
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def set_id(own: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets only (but for hash collisions)."""
    return int(np.bitwise_xor.reduce(mix(own + np.uint64(len(own)))).astype("int64")) if len(own) else 0


def min_hash_keys(own: np.ndarray) -> np.ndarray:
    least = np.full(len(HASH_FACTORS), np.iinfo("uint64").max, "uint64")
    for start in range(0, len(own), 1024):
        least = np.minimum(least, (own[start:start + 1024, None] * HASH_FACTORS).min(axis=0))
    return (mix(least).reshape(KEYS, HASHES_PER_KEY) * KEY_FACTORS).sum(axis=1, dtype="uint64").astype("int64")


def measure_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            sets = list(shingle_sets(batch.column("text")))
            keys = [min_hash_keys(own) for own in sets if len(own)]
            ends = np.cumsum([0, *(KEYS * bool(len(own)) for own in sets)], dtype="int32")
            flat = np.concatenate(keys) if keys else np.zeros(0, "int64")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(own) for own in sets], pa.int64()),
                "set_id": pa.array([set_id(own) for own in sets], pa.int64()),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            })

    return map_batches(
        documents.select("doc_id", "text"), run, "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>"
    )


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``set_id, group`` for sets that share a key with another one, directly or through others."""
    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("most")).where("b != most")
    found = connected_components(keyed.join(shared, "key").select(F.col("set_id").alias("a"), "b"))
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("group"))


class Forest:
    """Disjoint sets of positions, each named by its smallest member."""

    def __init__(self, start: np.ndarray):
        self.up = start

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def link(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.up[max(a, b)] = min(a, b)

    def linked(self, rows: np.ndarray) -> bool:
        """Whether all ``rows`` are in one set."""
        up = self.up
        while not np.array_equal(above := up[up[rows]], up[rows]):
            up[rows] = above
        return bool((up[rows] == up[rows[0]]).all())


class SignatureTree:
    """Sets in order of size and smallest shingle, with bitmaps and size ranges on every level."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(own) for own in sets])
        bits = max(256, 1 << int(2 * sizes.max() - 1).bit_length())
        maps = np.zeros((len(sets), bits // 8), "uint8")
        for row, own in zip(maps, sets, strict=True):
            row[:] = np.packbits(np.bincount((own % np.uint64(bits)).astype(int), minlength=bits) > 0)
        maps = maps.view("uint64")
        spare = sizes - np.bitwise_count(maps).sum(axis=1)  # shingles that share a bit with another of their set
        self.levels = [(maps, spare, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            maps, spare, least, most = self.levels[-1]
            cuts = np.arange(0, len(maps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(maps, cuts), np.maximum.reduceat(spare, cuts),
                np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts),
            ))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some set below node ``a[i]`` could be alike to one below ``b[i]``."""
        maps, spare, least, most = self.levels[level]
        room = np.minimum(np.minimum(most[a], most[b]), np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(spare[a], spare[b]))
        together = least[a] + least[b]
        return (100 + LEAST_PERCENT) * room >= LEAST_PERCENT * together

    def alike(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        common = int((b[at] == a).sum())
        return 100 * common >= LEAST_PERCENT * (len(a) + len(b) - common)

    def _below(self, level: int, node: int) -> np.ndarray:
        width = FANOUT**level
        return np.arange(node * width, min((node + 1) * width, len(self.sets)))

    def join(self, forest: Forest) -> None:
        """Link all alike sets, directly or through others.

        Nodes are first joined with themselves, so that what is close together is linked
        before distant nodes are looked at.
        """
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                if forest.root(a) != forest.root(b) and self.alike(a, b):
                    forest.link(a, b)
                continue
            rows = self._below(level, a) if a == b else np.r_[self._below(level, a), self._below(level, b)]
            if forest.linked(rows):
                continue
            count = len(self.levels[level - 1][0])
            left = np.arange(a * FANOUT, min((a + 1) * FANOUT, count))
            right = np.arange(b * FANOUT, min((b + 1) * FANOUT, count))
            x, y = (part.ravel() for part in np.meshgrid(left, right, indexing="ij"))
            x, y = (x[x <= y], y[x <= y]) if a == b else (x, y)
            x, y = (x[x < y], y[x < y]) if level == 1 else (x, y)
            kept = self.possible(level - 1, x, y)
            order = np.argsort(np.abs(x[kept] - y[kept]), kind="stable")[::-1]  # the last is taken first
            waiting += [(level - 1, int(i), int(j)) for i, j in zip(x[kept][order], y[kept][order], strict=True)]


def join_sets(rows: pa.Table) -> pa.Table:
    """Links ``a, b`` that connect the alike sets of one part; sets with equal ``label`` count as linked."""
    ids, first = np.unique(rows.column("set_id").to_numpy(), return_index=True)
    sets = [np.frombuffer(rows.column("shingles")[int(i)].as_buffer(), "uint64") for i in first]
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    ids, sets = ids[order], [sets[i] for i in order]
    _, start = np.unique(rows.column("label").to_numpy()[first][order], return_index=True)
    labels = rows.column("label").to_numpy()[first][order]
    leader = dict(zip(labels[start].tolist(), start.tolist(), strict=True))
    forest = Forest(np.array([leader[label] for label in labels.tolist()]))
    SignatureTree(sets).join(forest)
    roots = np.array([forest.root(i) for i in range(len(ids))])
    return pa.table({"a": ids, "b": ids[roots]})


def _links(rows: DataFrame, *by: str) -> DataFrame:
    let_workers_import(rows.sparkSession)
    return rows.groupBy(*by).applyInArrow(join_sets, "a bigint, b bigint")


def _grouped_sets(documents: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``set_id, group, n_shingles, shingles`` for every set in a group, read again from one document of each."""
    chosen = sets.join(groups, "set_id").select("doc_id", "set_id", "group").checkpoint()
    texts = documents.select("doc_id", "text").join(broadcast_if_few(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = list(shingle_sets(batch.column("text")))
            same = [set_id(own) == known for own, known in zip(found, batch.column("set_id").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "set_id": batch.column("set_id"), "group": batch.column("group"),
                "n_shingles": pa.array([len(own) for own in found], pa.int64()),
                "shingles": pa.array([own.tobytes() for own in found], pa.binary()),
            }).filter(pa.array(same))

    return map_batches(texts, run, "set_id bigint, group bigint, n_shingles bigint, shingles binary")


def linked_sets(documents: DataFrame, sets: DataFrame, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """``set_id, component``: components of the alike sets among ``sets`` (``set_id, doc_id, n_shingles, keys``)."""
    groups = candidate_groups(sets).checkpoint()
    weights = sets.join(groups, "set_id").groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / part_shingles).alias("parts"), F.min("set_id").alias("leader")
    )
    rows = _grouped_sets(documents, sets, groups).join(weights, "group")
    part = F.when(F.col("set_id") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), F.col("parts")))
    )
    dealt = rows.select("group", F.explode(part).alias("part"), "set_id", "shingles", F.col("set_id").alias("label"))
    links = _links(dealt, "group", "part").checkpoint()
    split = weights.where("parts > 1").checkpoint()
    if split.isEmpty():
        return links.select(F.col("a").alias("set_id"), F.col("b").alias("component"))

    labels = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    labels = labels.join(groups, "set_id").join(split, "group").checkpoint()
    leaders = labels.where("set_id = leader").select("group", F.col("label").alias("leading"))
    apart = labels.join(leaders, "group").where("label != leading").select("set_id", "group").checkpoint()
    blocks = apart.join(sets, "set_id").groupBy("group").agg(F.ceil(F.sum("n_shingles") / part_shingles).alias("blocks"))
    again = _grouped_sets(documents, sets, labels.select("set_id", "group").join(blocks.select("group"), "group"))
    again = again.join(labels.select("set_id", "label", "parts"), "set_id").join(blocks, "group")
    own_part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    against = again.select("*", own_part.alias("part")).select(
        "group", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "set_id", "shingles", "label"
    )
    asking = again.join(apart.select("set_id"), "set_id").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).alias("block"), "set_id", "shingles", "label",
    )
    more = _links(against.unionByName(asking), "group", "part", "block")
    found = connected_components(links.union(more))
    return found.select(F.col("node").alias("set_id"), "component")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id, text``).

    Two documents link when at least 80 % of their joint shingles are common to both;
    ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    shared_root(documents.sparkSession)
    members = measure_sets(documents).checkpoint()
    sets = members.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "keys"), "doc_id").alias("s")
    ).select("set_id", "s.*").checkpoint()
    linked = linked_sets(documents, sets)
    merged = sets.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "doc_id"
    )
    smallest = merged.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = merged.join(smallest, "component").select("set_id", "component_id")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return members.where(~alone).join(named, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        members.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents``, with all their columns, less those that are linked to a document with a smaller ``doc_id``."""
    repeats = near_duplicate_components(documents).where("component_id < doc_id").select("doc_id").distinct().checkpoint()
    return documents.join(broadcast_if_few(repeats), "doc_id", "left_anti").select(documents.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of each row of the ``documents`` table."""
    return near_duplicate_components(read_corpus_table(spark, root, "documents"))
