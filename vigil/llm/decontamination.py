"""Benchmark decontamination: passages of documents that repeat a benchmark item.

Windows of an item's own length slide over each whole text; a text shorter than the item is one
window.  They are compared with the item by the exact weighted Jaccard similarity of their
five-word shingles, shingles weighing as often as they occur.  A window that is 80 % alike lacks
a fifth of the item's shingles at most, so of any larger share it holds at least one.  Items are
listed under such a share, their rarest shingles, and only windows around one of those are
compared.  This loses no window.

Items are broadcast, at most ``ITEMS_AT_ONCE`` in one pass; more of them take more passes.

Defined results for odd input: NULL, empty and blank texts match nothing on either side;
texts and items of fewer than five words count as one shingle; repeated rows get equal
results, repeated items are one item each; a row without ``item_id`` still contaminates;
an empty table on either side gives no matches.  Other columns are ignored, or kept as they
are where documents are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import map_batches, read_corpus_table
from vigil.llm.shingles import SHINGLE_WORDS, in_pieces, words_of

LEAST_PERCENT = 80
ITEMS_AT_ONCE = 5_000


def best_window(at: np.ndarray, values: np.ndarray, size: int, starts: int, own: np.ndarray, uses: np.ndarray) -> tuple[int, int]:
    """How many shingles the window most like an item shares with it, and the first place of such a window.

    ``at`` are the places of shingles in a text and ``values`` the shingles there; windows of ``size``
    begin before place ``starts``.  The item has each shingle of ``own`` as often as ``uses`` says.
    """
    found = np.minimum(np.searchsorted(own, values), len(own) - 1)
    same = own[found] == values
    order = np.argsort(found[same], kind="stable")
    at, found = at[same][order], found[same][order]
    # A shingle counts in windows that hold it, but not in those with enough equal ones before it.
    number = np.arange(len(at))
    earlier = np.maximum(number - uses[found], 0)
    enough = (number >= uses[found]) & (found[earlier] == found)
    first = np.maximum(np.where(enough, at[earlier] + 1, 0), at - size + 1).clip(0)
    last = np.minimum(at, starts - 1)
    first, last = np.sort(first[first <= last]), np.sort(last[first <= last])
    if not len(first):
        return 0, 0
    common = np.searchsorted(first, first, "right") - np.searchsorted(last, first)
    best = int(np.argmax(common))
    return int(common[best]), int(first[best])


class ItemIndex:
    """Benchmark items, listed under their rarest shingles."""

    def __init__(self, ids: list, texts: pa.Array):
        hashes, ends = words_of(texts).shingles()
        sizes = np.diff(ends)
        used = np.flatnonzero(sizes)
        self.ids = [ids[i] for i in used]
        self.shingles = [np.unique(hashes[ends[i]:ends[i + 1]], return_counts=True) for i in used]
        self.sizes = sizes[used]
        self.known, place, uses = np.unique(hashes, return_inverse=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)  # which low hash bits occur, to pass over most shingles quickly
        self.seen[self.known & np.uint64(self.seen.size - 1)] = True
        item = np.repeat(np.arange(len(used)), self.sizes)
        order = np.lexsort((place, uses[place], item))
        rank = np.arange(len(item)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        rare = order[rank <= self.sizes[item] * (100 - LEAST_PERCENT) // 100]
        rare = rare[np.argsort(place[rare], kind="stable")]
        self.listed = item[rare]
        self.list_ends = np.searchsorted(place[rare], np.arange(len(self.known) + 1))

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each shingle occurs in some item."""
        found = self.seen[hashes & np.uint64(self.seen.size - 1)]
        at = np.flatnonzero(found)
        found[at] = self.known[np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)] == hashes[at]
        return found

    def near(self, at: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every item with a rare shingle among ``values``, and the places of those shingles."""
        place = np.searchsorted(self.known, values)
        first = self.list_ends[place]
        counts = self.list_ends[place + 1] - first
        items = self.listed[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        order = np.argsort(items, kind="stable")
        items, places = items[order], np.repeat(at, counts)[order]
        cuts = np.flatnonzero(np.diff(items, prepend=-1))
        yield from zip(items[cuts].tolist(), np.split(places, cuts[1:]), strict=True) if len(cuts) else ()

    def matches(self, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best similarity, its first word and the window's shingles for every item that the text repeats."""
        at = np.flatnonzero(hits)
        values = shingles[at]
        best: dict[int, tuple[float, int, int]] = {}
        for item, places in self.near(at, values):
            whole = int(self.sizes[item])
            size = min(whole, len(shingles))
            for part in np.split(places, np.flatnonzero(np.diff(places) >= size) + 1):
                a, b = np.searchsorted(at, (part[0] - size + 1, part[-1] + size)).tolist()
                if 100 * (b - a) < LEAST_PERCENT * whole:
                    continue
                common, start = best_window(at[a:b], values[a:b], size, len(shingles) - size + 1, *self.shingles[item])
                similarity = common / (size + whole - common)
                if 100 * common >= LEAST_PERCENT * (size + whole - common) and similarity > best.get(item, (0.0,))[0]:
                    best[item] = similarity, start, size
        return best

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
        """Position and matches of each text that has any."""
        if not self.ids:
            return
        hashes, ends = words_of(texts).shingles()
        hits = self.hits(hashes)
        counts = np.diff(np.r_[0, np.cumsum(hits)][ends])
        for i in np.flatnonzero(100 * counts >= LEAST_PERCENT * self.sizes.min()).tolist():
            if counts[i] and (found := self.matches(hashes[ends[i]:ends[i + 1]], hits[ends[i]:ends[i + 1]])):
                yield i, found


def _item_batches(benchmark: DataFrame, at_once: int) -> Iterator[tuple[list, pa.Array]]:
    """Items in lists of about ``at_once``, dealt by a hash of their text."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // at_once))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        yield [row["item_id"] for row in rows], pa.array([row["text"] for row in rows], pa.string())


def find_contamination(documents: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` for every item (``item_id, text``) that a document repeats."""
    def search(items: tuple[list, pa.Array]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in in_pieces(batches):
                rows = [
                    (batch.column("doc_id")[i].as_py(), index.ids[item], similarity, start, size + SHINGLE_WORDS - 1)
                    for i, found in index.search(batch.column("text")) for item, (similarity, start, size) in found.items()
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                names = ("doc_id", "item_id", "similarity", "first_word", "n_words")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
        return map_batches(documents.select("doc_id", "text"), run, schema)

    first, *rest = (search(items) for items in _item_batches(benchmark, items_at_once))
    for more in rest:
        first = first.unionByName(more)
    return first


def without_contaminated(documents: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The rows of ``documents``, with all their columns, that repeat no benchmark item."""
    for items in _item_batches(benchmark, items_at_once):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in in_pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[i for i, _ in index.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        documents = map_batches(documents, run, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` items that rows of the ``documents`` table repeat."""
    return find_contamination(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))
