"""Training-data jobs over a folder of Parquet tables.

Each job is ``job(spark, folder)``: it applies one operator of this package to its
whole table with production parameters.  ``TOKENIZER_DIR`` names the folder of the
tokenizer files, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignflow.llm import decontamination, exact_copies, language_model, line_chunks, main_text, near_duplicates, packing, personal_data, quality, repeated_passages, tokens, vector_codes


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages of documents that another document keeps."""
    return repeated_passages.find_repeated_passages(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from the others."""
    return language_model.score_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with how much of each."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates.find_near_duplicates(table(spark, folder, "documents"), similarity_pct=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without chunks of lines that an earlier document or place has too."""
    return line_chunks.remove_repeated_chunks(table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, with its error."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to."""
    return exact_copies.find_exact_copies(table(spark, folder, "documents"))
