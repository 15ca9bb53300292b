"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the side tables, and gets
what the stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.decontamination import find_contamination
from campaignflow.llm.jobs import table, tokenizer
from campaignflow.llm.line_chunks import remove_repeated_chunks
from campaignflow.llm.near_duplicates import find_near_duplicates
from campaignflow.llm.packing import pack_documents
from campaignflow.llm.quality import keep_good_documents
from campaignflow.session import intermediates, remove_written
from campaignflow.sources.sinks import output_folder, publish_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text, are too short or repeat themselves."""
    return keep_good_documents(docs, table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has; drop documents of which nothing is left."""
    rest = remove_repeated_chunks(docs).where("removed_lines = 0 or text != ''")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    dropped = find_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = find_contamination(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it.

    What a stage wrote on its way is removed when it ends, and its result when the next one has read it.
    """
    docs, before = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        path = output_folder(spark, None, name)
        with intermediates(spark):
            docs = publish_table(spark, stage(spark, docs, folder), path)
        remove_written(spark, before)
        before = [path]
    return docs
