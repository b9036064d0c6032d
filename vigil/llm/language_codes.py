"""Language identification by error-correcting output codes.

Every known language gets a codeword of bits.  For each bit a binary classifier over
hashed letter trigrams tells the languages with a 1 from those with a 0; its weights come
from trigram counts that Spark sums over all labelled texts.  A text's trigrams give one
margin per bit, and the language whose codeword has the least weighted logistic loss wins,
each bit weighing as much as it separates its two sides.  Texts whose second-best codeword
is nearly as close are flagged as ambiguous.

Defined results for odd input: ``und`` with score 0 for a text that is NULL or has no
letter; rows without a language are scored but not learned from; repeated rows get equal
results; an empty table gives an empty result; with no labelled text at all every row is
``und``.  Texts are taken whole.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.inputs import is_held_out, map_batches, read_corpus_table

BUCKETS = 1 << 14
UNDETERMINED = "und"
TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 4_000_000
SPACE = 32
#: Bytes of letters stay, also those of letters beyond ASCII; all others count as a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)], "uint8")


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """A bucket for every three neighbouring bytes; -1 where more than one of them is a space."""
    b = LETTERS[data].astype("int32")
    if len(b) < 3:
        return np.zeros(0, "int32")
    blanks = (b == SPACE).astype("int8")
    mixed = (b[:-2] * 0x2F0B4C47 ^ b[1:-1] * 0x1B873593 ^ b[2:] * 0x05EBCA6B).view("uint32")
    return np.where(blanks[:-2] + blanks[1:-1] + blanks[2:] > 1, -1, (mixed >> 12) % BUCKETS).astype("int32")


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts by text and bucket.  A text longer than ``BYTES_AT_ONCE`` is counted piece by piece."""
    counts = np.zeros((len(texts), BUCKETS), "float32")
    for row, text in zip(counts, texts, strict=True):
        data = np.frombuffer(b" " + text + b" ", "uint8")
        for start in range(0, max(len(data) - 2, 1), BYTES_AT_ONCE):
            found = trigram_buckets(data[start:start + BYTES_AT_ONCE + 2])
            row += np.bincount(found[found >= 0], minlength=BUCKETS)
    return counts


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 per language: every split of up to six languages, else the best of some random codes."""
    if languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, "int8").reshape(len(splits), languages).T
    random = np.random.default_rng(seed)
    bits = 12 * int(np.ceil(np.log2(languages)))
    tries = (np.where(random.random((languages, bits)) < 0.5, 1, -1).astype("int8") for _ in range(200))

    def least_distance(code: np.ndarray) -> int:
        agreement = code.astype(int) @ code.T
        np.fill_diagonal(agreement, -bits)
        return -int(agreement.max())

    return max((code for code in tries if np.all(np.abs(code.sum(axis=0)) < languages)), key=least_distance)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  #: languages x bits
    weights: np.ndarray  #: buckets x bits, log-odds
    importance: np.ndarray  #: by bit

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Weighted loss by text and language; margins grow with the square root of the text's length."""
        seen = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        margins = counts @ self.weights / np.sqrt(seen)
        each = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :])
        return each @ self.importance


def model_of(languages: list[str], counts: np.ndarray, smoothing: float = 0.5) -> LanguageModel:
    """Binary classifiers from the trigram counts of each language, every language weighing the same."""
    code = codewords(len(languages))
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    ones = np.stack([shares[bit == 1].mean(axis=0) for bit in code.T], axis=1) if code.size else np.zeros((BUCKETS, 0))
    zeros = np.stack([shares[bit == -1].mean(axis=0) for bit in code.T], axis=1) if code.size else np.zeros((BUCKETS, 0))
    weights = np.log(ones) - np.log(zeros)
    importance = ((ones - zeros) * weights).sum(axis=0)
    return LanguageModel(languages, code, weights.astype("float32"), importance / max(importance.sum(), 1e-9))


def count_by_language(labelled: DataFrame) -> DataFrame:
    """``lang, bucket, n`` over all rows of ``lang, text``; each task adds up its own texts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                one = trigram_counts([text.as_buffer().to_pybytes()])[0]
                totals[lang] = totals.get(lang, 0) + one.astype("int64")
        for lang, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(buckets), "bucket": buckets.astype("int32"), "n": total[buckets]}
            )

    lowered = labelled.select("lang", F.lower("text").alias("text"))
    counted = map_batches(lowered, run, "lang string, bucket int, n bigint")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``lang, text``.  The driver gets one count per language and bucket."""
    table = count_by_language(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]) if languages else [], table["bucket"].astype(int)] = table["n"]
    return model_of(languages, counts)


def identify_languages(documents: DataFrame, model: LanguageModel, ambiguity: float = 0.8) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``documents`` (``doc_id, text``).

    ``score`` is the softmax of the negative losses; a text is ambiguous where it is below ``ambiguity``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                lettered = np.array(part.column("lettered").to_pylist(), bool) & bool(model.languages)
                best, score = np.zeros(len(lettered), int), np.zeros(len(lettered))
                if lettered.any():
                    texts = [text.as_buffer().to_pybytes() for text, has in zip(part.column("text"), lettered) if has]
                    likelihood = np.exp(-SHARPNESS * model.losses(trigram_counts(texts)))
                    best[lettered] = likelihood.argmax(axis=1)
                    score[lettered] = likelihood.max(axis=1) / likelihood.sum(axis=1)
                names = [model.languages[i] if has else UNDETERMINED for i, has in zip(best, lettered)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                    "score": score, "ambiguous": pa.array(score < ambiguity),
                })

    text = F.coalesce(F.lower("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), text.rlike("\\p{L}").alias("lettered"))
    return map_batches(rows, run, "doc_id bigint, lang_pred string, score double, ambiguous boolean")


#: Turns losses into likelihoods for the score.
SHARPNESS = 8.0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each row of ``documents``, learned from those that are not held out."""
    documents = read_corpus_table(spark, root, "documents")
    model = train_language_model(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(documents, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
