"""Prepares a text corpus for training: from documents to token ids.

Each stage takes all that the one before it kept and returns documents
again; the last one returns their token ids. Between stages the documents
are written as Parquet to the cluster's shared storage, so a lost executor
costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorbay.llm import bpe, decontamination, jobs, quality, secret_scan, simhash
from vectorbay.sources.tables import read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.train_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(f"quality_score >= {quality.KEEP_FROM}").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets masked in their texts."""
    return secret_scan.redact_secrets(docs, jobs.new_folder(spark, "ledger"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of the documents with their token ids."""
    return bpe.encode_texts(docs.select("doc_id", "text"), jobs.rank_file()).select("doc_id", "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scans", mask_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = jobs.new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
