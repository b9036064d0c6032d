"""Every corpus operator takes odd rows and empty tables without failing, and keeps its row count."""

import os

import pytest
from llm.rows import odd_documents

from vigil.llm import (
    byte_bpe, decontamination, language_codes, line_dedup, nearest_examples, outlier_rules, rule_ensemble, secret_scan,
    signature_trees,
)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, 0, 1), (5, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")


def language_results(documents):
    return language_codes.identify_languages(documents, language_codes.train_language_model(documents))


ONE_ROW_EACH = {
    "quality rules": outlier_rules.apply_quality_rules,
    "toxicity": lambda d: nearest_examples.score_toxicity(d, labels(d.sparkSession)),
    "quality classifier": lambda d: rule_ensemble.score_quality(d, labels(d.sparkSession)),
    "language": language_results,
    "near duplicates": signature_trees.near_duplicate_components,
    "line dedup": line_dedup.remove_repeated_lines,
    "tokens": lambda d: byte_bpe.round_trip_digests(d, RANKS),
    "encode and decode": lambda d: byte_bpe.decode_documents(byte_bpe.encode_documents(d, RANKS), RANKS),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_result_for_each_row(spark, name):
    rows = odd_documents(spark)
    result = ONE_ROW_EACH[name](rows).collect()
    assert sorted(str(r["doc_id"]) for r in result) == sorted(str(r["doc_id"]) for r in rows.collect())
    twice = [tuple(r) for r in result if r["doc_id"] == 5]
    assert len(twice) == 2 and twice[0] == twice[1]


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_table_gives_an_empty_result(spark, name):
    assert ONE_ROW_EACH[name](odd_documents(spark).limit(0)).count() == 0


def test_contamination_and_secrets_with_odd_rows(spark):
    rows = odd_documents(spark)
    items = spark.createDataFrame([(1, None), (2, ""), (None, "nothing like any of the texts")], "item_id bigint, text string")
    for benchmark in (items, items.limit(0)):
        assert decontamination.find_contamination(rows, benchmark).count() == 0
        assert decontamination.without_contaminated(rows, benchmark).count() == rows.count()
    findings = secret_scan.find_candidates(rows).selectExpr("*", "1 AS label")
    assert secret_scan.scan_secrets(rows, findings).count() == 0


def test_rejected_documents_go_with_any_column_names(spark):
    rows = odd_documents(spark)
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(9)], "doc_id bigint, quality int")
    left = rule_ensemble.without_rejected(rows, known)
    verdicts = {r["doc_id"]: r["predicted"] for r in rule_ensemble.score_quality(rows.where("doc_id IS NOT NULL"), known).collect()}
    assert left.columns == rows.columns
    assert {r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()} == {i for i, kept in verdicts.items() if kept}
