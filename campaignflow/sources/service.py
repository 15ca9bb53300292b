"""Read saved responses of the remote marketing service as typed rows.

The service answers list calls (messages, group templates, ...) with XML
documents in which each record is one element.  Saved responses are read
with Spark's XML source: ``rowTag`` names the record element, the caller's
schema types the fields, and text is kept as sent (surrounding blanks
included), so the catalogue sync sees exactly what the service returned.
Files are split and parsed in parallel like any other file source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignflow.plans.catalog import FETCH_SCHEMA


def read_service_records(spark: SparkSession, paths: str | Sequence[str], row_tag: str,
                         schema: T.StructType) -> DataFrame:
    """Records of saved service responses, one row per ``row_tag`` element."""
    reader = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
              .option("mode", "PERMISSIVE").schema(schema))
    return reader.load(paths if isinstance(paths, str) else list(paths))


def read_message_fetches(spark: SparkSession, paths: str | Sequence[str], row_tag: str = "message") -> DataFrame:
    """Saved prepared-message list responses as catalogue fetch rows."""
    return read_service_records(spark, paths, row_tag, FETCH_SCHEMA)
