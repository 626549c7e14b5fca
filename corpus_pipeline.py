"""Turns a folder of raw documents into packed training sequences.

Each stage gets what the one before it kept. Poor texts go first, since that
leaves less for the others; copies next; then documents that would give
benchmark answers away; secrets are blanked out of what remains; and the rest
is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.llm.decontamination import without_leaks
from ledgerworks.llm.jobs import table, tokenizer
from ledgerworks.llm.near_duplicates import one_of_each_group
from ledgerworks.llm.packing import packed
from ledgerworks.llm.quality_classifier import good_documents
from ledgerworks.llm.secret_scan import without_secrets
from ledgerworks.session import checkpointed


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
