"""Secret scan with a random forest that removes false positives.

Candidates are runs of eight or more token characters that hold a digit, a capital after a small
letter or an assignment, also where several stand in one word, as in JSON without spaces.  After
a word that ends in ``=`` or ``:`` every such run is one, so passwords of letters only are seen
too.  Most candidates are harmless: checksums, commit ids, names, card and order numbers.  A forest trained on labelled findings tells them apart by length, changes
between character kinds, the share covered by dictionary words, the path they come from and
the words around them.  Dictionary and telling neighbours are learned from the labelled
findings too.

Extraction and scoring are DataFrame operations over whole texts.  Results carry a SHA-256
digest instead of the secret.

Defined results for odd input: a NULL or empty text has no candidates; a NULL path counts as
an empty one; a candidate at the edge of a text has empty neighbours; a candidate that occurs
more than once gives a row each time, as do repeated documents; an empty table gives an empty
result; labelled findings of one kind only give every candidate that label's score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.inputs import bounded_sample
from vigil.llm.statistics import let, words_of

MIN_LENGTH = 8
TOKEN = "[A-Za-z0-9_+/=.-]{%d,}" % MIN_LENGTH
MIXED = "[0-9]|[a-z][A-Z]|=[^=]"
SUSPECT_PATH = "(?i)test|example|sample|fixture|doc"
NEIGHBOURS = ("before_2", "before_1", "after_1")
SECRET_SCORE = 0.5


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, word, candidate`` and the neighbouring words, one row for each candidate in ``text``."""
    def of(words: Column) -> Column:
        near = lambda i, step: F.coalesce(F.get(words, i + step), F.lit("")).alias
        assigned = lambda i: F.coalesce(F.get(words, i - 1).rlike("[=:]$"), F.lit(False))
        runs = lambda w, i: F.filter(F.regexp_extract_all(w, F.lit(TOKEN), F.lit(0)), lambda run: run.rlike(MIXED) | assigned(i))
        found = F.transform(words, lambda w, i: F.when(
            (F.length(w) >= MIN_LENGTH) & (w.rlike(MIXED) | assigned(i)) & w.rlike(TOKEN),
            F.transform(runs(w, i), lambda run: F.struct(
                i.alias("word"), run.alias("candidate"), near(i, -2)("before_2"), near(i, -1)("before_1"), near(i, 1)("after_1")
            )),
        ))
        return F.flatten(F.array_compact(found))

    return documents.select("doc_id", F.coalesce(path, F.lit("")).alias("path"), F.inline(let(words_of(F.col("text")), of)))


def plain_word(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), "[^a-z=:]+", "")


@dataclass(frozen=True)
class SecretModel:
    """The forest with the word lists that its features are made from."""

    forest: RandomForestClassificationModel | None
    share: float  #: of secrets among the labelled findings
    neighbours: Sequence[str]
    dictionary: Sequence[str]

    def features(self) -> Column:
        candidate = F.col("candidate")
        length = F.length(candidate)
        changes = F.size(F.split(candidate, "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) - 1
        covered = F.lit(0)
        if self.dictionary:
            covered = length - F.length(F.regexp_replace(F.lower(candidate), "|".join(self.dictionary), ""))
        letters = F.length(F.regexp_replace(candidate, "[^A-Za-z]", ""))
        around = F.array(*(plain_word(F.col(name)) for name in NEIGHBOURS))
        values = [
            length, changes / length, covered / length, letters / length,
            F.col("path").rlike(SUSPECT_PATH), F.size(F.split("path", "/")),
            *(F.array_contains(around, word) for word in self.neighbours),
        ]
        return array_to_vector(F.array(*(value.cast("double") for value in values)))

    def score(self, findings: DataFrame) -> DataFrame:
        if self.forest is None:
            return findings.withColumn("score", F.lit(self.share))
        scored = self.forest.transform(findings.withColumn("features", self.features()))
        extra = ("features", "rawPrediction", "prediction", "probability")
        return scored.withColumn("score", vector_to_array("probability")[1]).drop(*extra)


def _frequent(words: DataFrame, most: int) -> list[str]:
    counted = words.where("length(word) > 0").groupBy("word").count().where("count > 2")
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def train_secret_model(
    findings: DataFrame, max_findings: int = 50_000, neighbours: int = 20, dictionary: int = 200, seed: int = 3
) -> SecretModel:
    """Learn from labelled ``findings``: the columns of ``find_candidates`` and ``label``, 1 for a true secret.

    ``max_findings`` bounds the rows that are learned from.
    """
    known = bounded_sample(findings.where("label IS NOT NULL"), "candidate", max_findings).cache()
    around = known.select(F.explode(F.array(*NEIGHBOURS)).alias("word")).select(plain_word(F.col("word")).alias("word"))
    words = _frequent(around.where("word RLIKE '^[a-z]{4,}$'"), dictionary)
    share = known.agg(F.avg("label")).first()[0]
    model = SecretModel(None, 0.0 if share is None else float(share), _frequent(around, neighbours), words)
    if share not in (None, 0.0, 1.0):
        rows = known.select(model.features().alias("features"), F.col("label").cast("double"))
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, featureSubsetStrategy="onethird", seed=seed).fit(rows)
        model = SecretModel(forest, model.share, model.neighbours, words)
    known.unpersist()
    return model


def scan_secrets(documents: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """Secrets in ``documents`` (``doc_id, text`` and a path column), by a forest trained on ``findings``.

    Returns ``doc_id, word`` (its place in the text), ``length``, ``sha256`` and ``score`` of
    each candidate that the forest does not take for a false positive.
    """
    scored = train_secret_model(findings).score(find_candidates(documents, path))
    return scored.where(F.col("score") >= SECRET_SCORE).select(
        "doc_id", "word", F.length("candidate").alias("length"), F.sha2(F.col("candidate").cast("binary"), 256).alias("sha256"), "score"
    )
