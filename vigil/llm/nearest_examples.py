"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

The vocabulary holds the words and word beginnings that tell toxic from other labelled
texts (by likelihood ratio), so that a few telling words are not drowned by a long text.  Document
frequencies are counted over all documents.  A bounded set of labelled examples forms a
block-max inverted index: postings in blocks of examples, each term with its largest
weight per block.  A query visits blocks by falling upper bound and stops when no block
left can change its nearest examples, so these are exact.  Near examples weigh more in
the vote; votes are calibrated on the examples themselves, each scored without itself.

Defined results for odd input: a NULL or empty text, like any text without a vocabulary
term, has no neighbours and gets the share of toxic ones among such examples; repeated
rows get equal scores; equal similarities go to the smaller example id; without labels
every score is 0; an empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import bounded_sample, is_held_out, map_batches, one_label_per_document, read_corpus_table
from vigil.llm.statistics import let
from vigil.session import shared_root

REJECT_SCORE = 0.7
NEIGHBOURS = 15
BLOCK = 128
STEM_LENGTHS = (5, 7)
#: Uses of a term in one text from which on it counts as another, rarer term.
LEVELS = (1, 2, 4)
#: Votes are calibrated in steps of this size.
VOTE_STEPS = 50
NO_NEIGHBOUR = -1.0


def words_of(text: Column) -> Column:
    """Lower-case runs of letters."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+")


def forms_of(word: Column) -> Column:
    """The word and its longer beginnings, marked by a star, which stand for its inflected forms."""
    starts = (F.when(F.char_length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit("*"))) for n in STEM_LENGTHS)
    return F.array_compact(F.array(word, *starts))


def term_levels(text: Column, vocabulary: list[str]) -> Column:
    """Numbers of the vocabulary terms in a text: ``3 t`` for term ``t``, ``3 t + 1`` and ``3 t + 2`` from two and four uses on."""
    if not vocabulary:
        return F.array().cast("array<int>")
    whole = [term for term in vocabulary if not term.endswith("*")] or [""]
    begins = {n: [term[:-1] for term in vocabulary if term.endswith("*") and len(term) == n + 1] for n in STEM_LENGTHS}

    def telling(word: Column) -> Column:
        found = word.isin(whole)
        for n, starts in begins.items():
            found = found | ((F.char_length(word) > n) & F.left(word, F.lit(n)).isin(starts)) if starts else found
        return found

    terms = F.filter(F.flatten(F.transform(F.filter(words_of(text), telling), forms_of)), lambda t: t.isin(vocabulary))

    def levels(found: Column) -> Column:
        def of(term: Column) -> Column:
            number = (F.array_position(F.lit(vocabulary), term).cast("int") - 1) * len(LEVELS)
            uses = F.size(F.filter(found, lambda other: other == term))
            return F.array_compact(F.array(*(F.when(uses >= least, number + i) for i, least in enumerate(LEVELS))))

        return F.flatten(F.transform(F.array_distinct(found), of))

    return let(terms, levels)


def telling_terms(labelled: DataFrame, most: int) -> list[str]:
    """The terms of ``text`` that go with ``label`` 1 far more often than chance allows, the strongest ``most`` of them."""
    totals = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    n, ones = totals["n"], totals["ones"] or 0
    if not 0 < ones < n:
        return []
    forms = F.array_distinct(F.flatten(F.transform(F.array_distinct(words_of(F.col("text"))), forms_of)))
    seen = labelled.select("label", F.explode(forms).alias("term")).where("term != ''")
    counts = seen.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("k")).where("n > 2").cache()
    expected = F.col("n") * (ones / n)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("k"), expected) + part(F.col("n") - F.col("k"), F.col("n") - expected))
    limit = 2 * math.log(max(counts.count(), 1)) + 6
    found = counts.where((F.col("k") > expected) & (ratio > limit)).orderBy(ratio.desc(), "term").limit(most).collect()
    counts.unpersist()
    return [row["term"] for row in found]


@dataclass(frozen=True)
class Examples:
    """A block-max inverted index over normalised vectors; examples are ordered by id."""

    ids: np.ndarray
    labels: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]  #: by term: examples, weights
    peaks: np.ndarray  #: terms x blocks, largest weight

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Examples:
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        blocks = max(1, -(-len(ids) // BLOCK))
        padded = np.zeros((blocks * BLOCK, vectors.shape[1]), vectors.dtype)
        padded[: len(ids)] = vectors
        postings = [(rows := np.flatnonzero(column), column[rows]) for column in vectors.T]
        return cls(ids, labels, postings, padded.reshape(blocks, BLOCK, -1).max(axis=1).T.copy())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples with a similarity above 0, as positions and similarities, without the one of id ``skip``."""
        bounds = weights @ self.peaks[terms]
        found, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < scores[-1] - 1e-9:
                break
            part = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                rows, values = self.postings[term]
                low, high = np.searchsorted(rows, (block * BLOCK, (block + 1) * BLOCK))
                part[rows[low:high] - block * BLOCK] += weight * values[low:high]
            hits = np.flatnonzero(part > 0)
            hits = hits[self.ids[hits + block * BLOCK] != skip] if skip is not None else hits
            found, scores = np.r_[found, hits + block * BLOCK], np.r_[scores, part[hits]]
            best = np.lexsort((found, -np.round(scores, 9)))[:NEIGHBOURS]
            found, scores = found[best], scores[best]
        return found, scores

    def vote(self, terms: np.ndarray, weights: np.ndarray, skip: int | None) -> tuple[float, list[int]]:
        """Share of label 1 among the nearest, weighed by closeness, and their ids."""
        found, scores = self.nearest(terms, weights, skip)
        if not len(found):
            return NO_NEIGHBOUR, []
        closeness = 1 / (0.05 + np.maximum(1 - scores, 0))
        return float(closeness @ self.labels[found] / closeness.sum()), self.ids[found].tolist()


def weighted_terms(terms: list[int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text, all different, with their normalised TF-IDF weights; levels carry the frequency."""
    found = np.sort(np.array(terms, int))
    return found, idf[found] / max(float(np.linalg.norm(idf[found])), 1e-12)


def neighbour_votes(hits: DataFrame, examples: Examples, idf: np.ndarray) -> DataFrame:
    """``doc_id, vote, evidence`` for rows of ``doc_id`` and term numbers ``terms``."""
    shared = hits.sparkSession.sparkContext.broadcast((examples, idf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, idf = shared.value
        known = set(examples.ids.tolist())
        seen: dict[tuple, tuple[float, list[int]]] = {}
        for batch in batches:
            votes = []
            for doc_id, terms in zip(batch.column("doc_id").to_pylist(), batch.column("terms").to_pylist(), strict=True):
                skip = doc_id if doc_id in known else None
                key = (skip, *sorted(terms))
                if key not in seen:
                    seen = {} if len(seen) > 50_000 else seen
                    seen[key] = examples.vote(*weighted_terms(terms, idf), skip) if terms else (NO_NEIGHBOUR, [])
                votes.append(seen[key])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "vote": pa.array([v for v, _ in votes], pa.float64()),
                "evidence": pa.array([e for _, e in votes], pa.list_(pa.int64())),
            })

    return map_batches(hits, run, "doc_id bigint, vote double, evidence array<bigint>")


def rising_shares(counts: list[tuple[int, int, int]]) -> dict[int, float]:
    """Share of label 1 by vote step (step, rows, ones), pooled where needed so that it never falls."""
    pools: list[list] = []
    for step, rows, ones in sorted(counts):
        pools.append([[step], rows, ones])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            steps, rows, ones = pools.pop()
            pools[-1] = [pools[-1][0] + steps, pools[-1][1] + rows, pools[-1][2] + ones]
    return {step: ones / rows for steps, rows, ones in pools for step in steps}


def _calibrated(votes: DataFrame, known: DataFrame) -> Column:
    """A score for ``vote``: mostly the share of label 1 at that vote, with a little of the vote itself to order ties."""
    step = F.floor(F.col("vote") * VOTE_STEPS).cast("int")
    counted = votes.join(known, "doc_id").groupBy(step.alias("step")).agg(F.count("*"), F.sum("label")).collect()
    shares = rising_shares([tuple(row) for row in counted])
    score = F.lit(0.0)
    for at, share in sorted(shares.items()):
        score = F.when(step >= at, share).otherwise(score)
    return F.lit(0.99) * score + F.lit(0.01) * F.greatest(F.col("vote"), F.lit(0.0))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 500
) -> DataFrame:
    """Score every document (``doc_id, text``) by the labels (``doc_id, toxic``) of documents not held out.

    ``max_examples`` bounds the labelled documents that serve as examples and ``max_terms``
    the vocabulary, and with them what is broadcast.  Returns ``doc_id, held_out, score,
    predicted, evidence`` (ids of the nearest examples), one row for each input row.
    """
    shared_root(documents.sparkSession)
    known = one_label_per_document(labels, "toxic").where(~is_held_out(F.col("doc_id"))).checkpoint()
    chosen = bounded_sample(known, "doc_id", max_examples)
    vocabulary = telling_terms(documents.select("doc_id", "text").join(chosen, "doc_id"), max_terms)
    hits = documents.select("doc_id", term_levels(F.col("text"), vocabulary).alias("terms")).checkpoint()

    seen = hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    idf = np.ones(max(len(vocabulary), 1) * len(LEVELS))
    total = hits.count()
    for row in seen:
        idf[row["term"]] = 1 + math.log(total / row["count"])
    rows = hits.join(chosen, "doc_id").where(F.size("terms") > 0).dropDuplicates(["doc_id"]).collect()
    vectors = np.zeros((len(rows), len(idf)), "float32")
    for vector, row in zip(vectors, rows, strict=True):
        terms, weights = weighted_terms(row["terms"], idf)
        vector[terms] = weights
    examples = Examples.of(
        np.array([row["doc_id"] for row in rows], "int64"), np.array([row["label"] for row in rows], float), vectors
    )
    votes = neighbour_votes(hits, examples, idf).checkpoint()
    return votes.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), _calibrated(votes, known).alias("score"), "evidence",
    ).select("doc_id", "held_out", "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"), "evidence")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score with its evidence for each row of the ``documents`` table."""
    return score_toxicity(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "labels"))
