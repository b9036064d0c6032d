"""The manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from llm.rows import odd_documents
from pyspark.sql import functions as F

from vigil.llm import manifest

COLUMNS = ["doc_id", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top, and before and after each node on its way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes), 2):
            run = nodes[k:k + 2]
            for j in range(len(run)):
                for i in below[k + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        below = [sum(below[k:k + 2], []) for k in range(0, len(below), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("count", [*range(1, 18), 31, 33])
def test_appended_trees_have_the_same_witnesses(count):
    nodes = [digest(str(i)) for i in range(count)]
    open_trees = manifest.OpenSubtrees()
    for node in nodes:
        open_trees.append(node)
    assert (open_trees.finish(), open_trees.witnesses) == tree(nodes)


def test_manifest_over_several_blocks(spark):
    sizes = {None: 3, "a": 1, "b": 2 * manifest.BLOCK + 5, "é": 40}
    rows = [(i, f"text {i}", lang) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(5)
    found = manifest.build_manifest(table, COLUMNS, "lang", "doc_id", ["lang", "doc_id"]).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("witness"))
    ).collect()
    trees = {lang: tree([digest(f"{len(str(i))}:{i}", f"{5 + len(str(i))}:text {i}") for i in range(n)]) for lang, n in sizes.items()}
    root, above = tree([top for top, _ in trees.values()])
    above = dict(zip(trees, above))
    assert len(found) == len(rows)
    for r in found:
        top, paths = trees[r["lang"]]
        witness = [tuple(step) for step in r["witness"]]
        assert (r["subroot"], r["root"], r["folded"]) == (top, root, root) and witness == paths[r["doc_id"]] + above[r["lang"]]


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = manifest.build_manifest(rows, COLUMNS, "lang", "doc_id", ["doc_id", "_id"])
    checked = found.select(manifest.fold(F.col("leaf"), F.col("witness")).alias("folded"), "root").distinct().collect()
    assert found.count() == rows.count() and len(checked) == 1 and checked[0]["folded"] == checked[0]["root"]
    assert manifest.build_manifest(rows.limit(0), COLUMNS, "lang", "doc_id", ["doc_id"]).count() == 0
