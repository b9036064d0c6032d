"""Fingerprints and their block tables against comparing all pairs."""

import random
from itertools import combinations

from llm.rows import documents, odd_documents, words

from vigil.llm import fingerprints


def test_equal_texts_agree_and_edited_ones_nearly(spark):
    own = words(1, 200)
    texts = [" ".join(own), " ".join([*own[:150], *words(2, 50)]), " ".join(words(3, 200)), " ".join(own), None, ""]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(documents(spark, texts), ["doc_id"]).collect()}
    bits = lambda a, b: ((found[a] ^ found[b]) % 2**64).bit_count()
    assert bits(0, 3) == 0 and found[4] == found[5] == 0
    assert bits(0, 1) < 24 < bits(0, 2) + 6


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = fingerprints.fingerprint_texts(rows, ["doc_id"])
    assert found.count() == rows.select("doc_id", "text").distinct().count()
    empty = fingerprints.fingerprint_texts(rows.limit(0), ["doc_id"])
    assert fingerprints.near_fingerprint_classes(empty).count() == 0


def test_classes_equal_those_of_all_pairs(spark):
    chosen = random.Random(3)
    known = [chosen.getrandbits(64) for _ in range(30)]
    for base in known[:10]:
        last = base
        for _ in range(8):  # each step leads further away from the base
            last ^= sum(1 << bit for bit in chosen.sample(range(64), chosen.randint(1, 4)))
            known.append(last)
    up = list(range(len(known)))
    for a, b in combinations(range(len(known)), 2):
        if (known[a] ^ known[b]).bit_count() <= fingerprints.RADIUS:
            low, high = sorted((up[a], up[b]))
            up = [low if x == high else x for x in up]
    signed = [x - 2**64 if x >= 2**63 else x for x in known]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, fingerprint bigint")
    found = {r["fingerprint"]: r["class_id"] for r in fingerprints.near_fingerprint_classes(rows).collect()}
    assert [found[x] for x in signed] == up
