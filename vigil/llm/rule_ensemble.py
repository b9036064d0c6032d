"""Quality classifier: a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled documents; every path from a root to a node
becomes a conjunctive rule such as ``symbols_per_word > 0.4 and distinct_share <= 0.7``.
A logistic regression with an L1 penalty weighs the rules and sets most weights to zero.
What is left is compiled into one Spark column expression, so scoring runs without any
model object or Python worker.

Defined results for odd input: a NULL text counts as an empty one and gets a score like
any other; repeated rows are scored alike; an empty table gives an empty result; labels
that contradict each other for one document are not learned from; without labels of both
kinds every score is the share of label 1 (0.5 without any).  Result columns come first
and other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import bounded_sample, broadcast_if_few, is_held_out, one_label_per_document, read_corpus_table
from vigil.llm.statistics import text_statistics
from vigil.session import shared_root

FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper_words / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "n_dup_lines": "n_dup_lines",
}
ACCEPT_SCORE = 0.5


@dataclass(frozen=True)
class Rule:
    """Bounds ``low < feature <= high`` by feature name, all of which must hold."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        parts = [
            part
            for name, low, high in self.bounds
            for part in ([F.col(name) > low] if low > -math.inf else []) + ([F.col(name) <= high] if high < math.inf else [])
        ]
        both = parts[0]
        for part in parts[1:]:
            both = both & part
        return both

    def narrowed(self, name: str, low: float, high: float) -> Rule:
        bounds = {n: (a, b) for n, a, b in self.bounds}
        a, b = bounds.get(name, (-math.inf, math.inf))
        bounds[name] = (max(a, low), min(b, high))
        return Rule(tuple(sorted((n, *ab) for n, ab in bounds.items())))


def tree_rules(description: str, names: Sequence[str]) -> set[Rule]:
    """One rule for every node below the root of a tree, from the tree's printed form."""
    rules, path = set(), {}
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth, name, limit = len(found[1]), names[int(found[3])], float(found[5])
        above = [rule for d, rule in path.items() if d < depth]
        interval = (-math.inf, limit) if found[4] == "<=" else (limit, math.inf)
        rule = (above[-1] if above else Rule(())).narrowed(name, *interval)
        path = {d: r for d, r in path.items() if d < depth} | {depth: rule}
        rules.add(rule)
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weighted: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        margin = F.lit(self.intercept)
        for rule, weight in self.weighted:
            margin = margin + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))


def _constant(share: float) -> RuleEnsemble:
    share = min(max(share, 0.001), 0.999)
    return RuleEnsemble(math.log(share / (1 - share)), ())


def fit_rule_ensemble(
    rows: DataFrame, features: Sequence[str], trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Learn from ``rows`` of double ``features`` and a ``label`` of 0 or 1."""
    rows = rows.select(*features, F.col("label").cast("double")).cache()
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        rows.unpersist()
        return _constant(0.5 if share is None else share)
    vectors = rows.select("label", array_to_vector(F.array(*features)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, features)}, key=repr)
    if not rules:
        rows.unpersist()
        return _constant(share)
    fired = rows.select("label", array_to_vector(F.array(*(r.column().cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired)
    rows.unpersist()
    weighted = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if abs(w) > 1e-9)
    return RuleEnsemble(float(lasso.intercept), weighted)


def document_features(documents: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text as ``version`` and the columns of ``FEATURES`` for each row."""
    version = F.xxhash64("text").alias("version")
    measured = documents.select("doc_id", version, F.inline(F.array(text_statistics(F.col("text")))))
    return measured.select("doc_id", "version", *(F.expr(text).cast("double").alias(name) for name, text in FEATURES.items()))


def _scored(documents: DataFrame, labels: DataFrame, max_training_rows: int) -> DataFrame:
    shared_root(documents.sparkSession)
    measured = document_features(documents).checkpoint()
    known = one_label_per_document(labels, "quality").where(~is_held_out(F.col("doc_id")))
    training = bounded_sample(measured.join(known, "doc_id"), "doc_id", max_training_rows)
    ensemble = fit_rule_ensemble(training, list(FEATURES))
    return measured.select("doc_id", "version", ensemble.score().alias("score"))


def score_quality(documents: DataFrame, labels: DataFrame, max_training_rows: int = 50_000) -> DataFrame:
    """Score every document (``doc_id, text``) by the labels (``doc_id, quality``) of documents not held out.

    ``max_training_rows`` bounds the labelled rows that the rules are learned from; every
    document is measured and scored.  Returns ``doc_id, held_out, score, predicted``, one
    row for each input row.
    """
    return _scored(documents, labels, max_training_rows).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def without_rejected(documents: DataFrame, labels: DataFrame, max_training_rows: int = 50_000) -> DataFrame:
    """``documents``, with all their columns, less those that the classifier rejects."""
    scores = _scored(documents, labels, max_training_rows)
    rejected = scores.where(F.col("score") < ACCEPT_SCORE).select("doc_id", "version").distinct().checkpoint()
    same = F.col("own.doc_id").eqNullSafe(F.col("rejected.doc_id")) & (F.xxhash64("own.text") == F.col("rejected.version"))
    return documents.alias("own").join(broadcast_if_few(rejected).alias("rejected"), same, "left_anti")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for each row of the ``documents`` table."""
    return score_quality(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "labels"))
