"""Made-up documents for the corpus tests, odd ones among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, score string, _id string, _version string, _gone string"
ODD_TEXTS = (None, "", " \n\t ", "one", "a b c", "Same words here today again", "Same words here today again", "x" * 50_000, "?!")


def words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(count)]


def documents(spark, texts, first_id=0):
    """One document for each text, with columns whose names clash with results."""
    rows = [(first_id + i, t, "en", "web", None, "own", "own", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts, a whole row twice, and rows with nothing but NULL or without an id."""
    base = documents(spark, ODD_TEXTS)
    extra = spark.createDataFrame([(None,) * 10, (None, "no id here at all", None, None, 1, *(None,) * 5)], SCHEMA)
    return base.union(base.where("doc_id = 5")).union(extra)
