"""A training corpus from raw documents, in five stages.

Bad texts go first, then near duplicates and benchmark passages; what is left
is mixed from its sources by weight and written as token files.  Every stage
takes the documents that the one before kept, so a run can resume at any
stage's table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aeroflow.llm import decontamination, mixing, quality_classifier, similarity_join, token_files
from aeroflow.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return similarity_join.one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin the documents of each source to its target weight."""
    return mixing.repeat_documents(mixing.mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files; return place, length and checksum of each."""
    return token_files.token_file_digests(
        spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet and read back for the next."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
