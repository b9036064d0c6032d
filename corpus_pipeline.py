"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage works on everything that the one before it kept, and its result is written as
Parquet before the next one reads it, so a lost executor or a failed stage repeats no more
than its own work.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import RANK_FILE, encode_and_compare
from vigil.llm.decontamination import without_contaminated
from vigil.llm.inputs import read_corpus_table
from vigil.llm.line_dedup import remove_repeated_lines
from vigil.llm.rule_ensemble import without_rejected
from vigil.llm.signature_trees import without_near_duplicates
from vigil.session import shared_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return without_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents that have nothing else."""
    left = remove_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '[^ \\\\s]'").drop("removed_lines")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat an item of the benchmark."""
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ``token_ids``, their number, and whether they decode to the very same text."""
    return encode_and_compare(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    folder = f"{shared_root(spark)}/corpus-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
