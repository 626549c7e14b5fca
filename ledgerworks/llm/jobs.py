"""The operators applied to whole tables of a folder, as jobs that take a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.llm.dataset_manifest import proof_report
from ledgerworks.llm.decontamination import benchmark_leaks
from ledgerworks.llm.language_id import languages
from ledgerworks.llm.main_text import main_texts
from ledgerworks.llm.near_duplicates import near_duplicate_groups
from ledgerworks.llm.packing import packing_report
from ledgerworks.llm.prefix_trie import prefix_trie
from ledgerworks.llm.quality_classifier import quality_scores
from ledgerworks.llm.quality_rules import quality_verdicts
from ledgerworks.llm.secret_scan import secret_report
from ledgerworks.llm.token_counts import token_counts
from ledgerworks.llm.token_files import token_file_report
from ledgerworks.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, to be revoked and blanked out."""
    return secret_report(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document costs, and how much of it fits into 4096."""
    return token_counts(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measurements of every document and what the current policy makes of them."""
    return quality_verdicts(table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a question of the benchmark, also with other values."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token files, checked by reading them back."""
    return token_file_report(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                             scratch_path(spark, "token-files"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 4096 tokens."""
    return packing_report(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return languages(table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document that it belongs to the data set."""
    return proof_report(table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_texts(table(spark, folder, "pages"))


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The beginnings that conversations share."""
    return prefix_trie(table(spark, folder, "conversations"))
