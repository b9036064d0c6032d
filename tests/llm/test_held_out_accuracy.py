"""Learned corpus models on documents that they have not learned from."""

from pyspark.sql import functions as F

from vigil.llm import secret_scan
from vigil.llm.inputs import read_corpus_table
from vigil.llm.language_codes import codewords, document_languages
from vigil.llm.nearest_examples import toxicity_scores
from vigil.llm.outlier_rules import chi_square_limit, quality_rule_verdicts
from vigil.llm.rule_ensemble import quality_scores


def share_right(results, truth, predicted, actual):
    rows = results.where("held_out").join(truth, "doc_id").where(F.col(actual).isNotNull())
    return rows.agg(F.avg((F.col(predicted) == F.col(actual)).cast("int"))).first()[0]


def test_quality_language_and_toxicity(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels, texts = read_corpus_table(spark, root, "labels"), read_corpus_table(spark, root, "documents").select("doc_id", "lang")
    assert share_right(quality_scores(spark, root), labels, "predicted", "quality") > 0.97
    assert share_right(document_languages(spark, root), texts, "lang_pred", "lang") > 0.98
    assert share_right(toxicity_scores(spark, root), labels, "predicted", "toxic") > 0.93


def test_outlier_rules_keep_good_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    judged = quality_rule_verdicts(spark, root).join(read_corpus_table(spark, root, "labels"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.where("NOT base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.2


def test_known_chi_square_limit():
    assert abs(chi_square_limit(0.95, 6) - 12.592) < 0.001


def test_codewords_differ():
    for languages in (2, 4, 9, 40):
        assert len({tuple(row) for row in codewords(languages)}) == languages


def test_forest_tells_credentials_from_checksums(spark):
    # Made-up credentials and checksums.
    ids = spark.range(200).withColumn("c", F.sha1(F.col("id").cast("string").cast("binary")))
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit("set password = "), "c", F.lit(" now"))).otherwise(F.concat(F.lit("see commit "), "c", F.lit(" there")))
    rows = ids.select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("app/settings").alias("source"))
    known = secret_scan.find_candidates(rows.where("doc_id < 120")).withColumn("label", (F.col("doc_id") % 2 == 0).cast("int"))
    found = secret_scan.scan_secrets(rows.where("doc_id >= 120"), known)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(120, 200, 2))
