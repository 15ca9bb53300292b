"""Extract-format jobs over a table folder.

Formats and their templates are read from the headers of the extract files;
a template's collaterals from its extract records; the messages a
collateral is attached to from the response feed; messages from the synced
catalogue, in every environment unless one is named.  The attributes each message uses in its
content come from outside (a table of (message_id, attribute)), since the
catalogue holds no message bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.jobs.catalog import SYNC_AT
from campaignflow.plans import audience as A
from campaignflow.plans import catalog as K
from campaignflow.plans import delivery as V
from campaignflow.plans import formats as Fm
from campaignflow.session import materialize
from campaignflow.sources.tables import Tables


def _formats(t: Tables) -> tuple[DataFrame, DataFrame]:
    return Fm.extract_formats(V.file_facts(t.lead_extract_lines))


def _catalog(t: Tables, environment: str | None) -> DataFrame:
    """The synced catalogue of one environment, or of all for None."""
    catalog = K.sync_message_catalog(t.prepared_messages, SYNC_AT)[0]
    return catalog if environment is None else catalog.where(F.col("environment") == F.lit(environment))


def _attached(t: Tables, environment: str | None) -> DataFrame:
    lines = t.lead_extract_lines
    facts = V.file_facts(lines)
    links = Fm.template_collaterals(V.parse_extract_records(lines, facts)[0], facts)
    return Fm.attached_messages(links, t.collaterals, Fm.message_attachments(t.email_responses),
                                _catalog(t, environment))


def template_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Extract format id and name of each output template seen in the extracts."""
    templates, formats = _formats(Tables(spark, folder))
    return Fm.template_formats(templates, formats)


def attached_messages(spark: SparkSession, folder: str, environment: str | None = None) -> DataFrame:
    """Catalogue messages attached to each template, with the lowest collateral id per message."""
    return _attached(Tables(spark, folder), environment)


def check_personalization(spark: SparkSession, folder: str, used: DataFrame,
                          environment: str | None = None) -> DataFrame:
    """Attributes attached messages use that their template's current format does not deliver."""
    t = Tables(spark, folder)
    templates, formats = _formats(t)
    return Fm.check_personalization(_attached(t, environment), used, templates, formats)


def prune_extract_formats(spark: SparkSession, folder: str, used: DataFrame,
                          always_keep: Sequence[str] = Fm.ALWAYS_KEEP, environment: str | None = None) -> DataFrame:
    """Columns each extract format keeps after trimming to what its messages use."""
    t = Tables(spark, folder)
    templates, formats = _formats(t)
    return Fm.prune_extract_formats(formats, templates, _attached(t, environment), used, always_keep)


def derive_extract_formats(spark: SparkSession, folder: str, used: DataFrame,
                           message_ids: Sequence[int] | None = None, skeleton: Sequence[str] = Fm.SKELETON,
                           environment: str | None = None) -> DataFrame:
    """An extract format per catalogue message (or per given message id)."""
    messages = _catalog(Tables(spark, folder), environment).select(F.col("id").alias("message_id"))
    if message_ids is not None:
        messages = messages.where(F.col("message_id").isin(*message_ids))
    return Fm.derive_extract_formats(messages, used, skeleton)


def validate_messages(spark: SparkSession, folder: str, used: DataFrame, definitions=A.DEFAULT_DEFINITIONS,
                      environment: str | None = None) -> DataFrame:
    """Problems of every message the response feed names: unknown to the
    catalogue, attached to a collateral the collateral table lacks, or using
    an archived attribute."""
    t = Tables(spark, folder)
    # One pass over the response feed: its distinct (message, collateral)
    # pairs give both the wanted messages and their content references.
    pairs = materialize(t.email_responses.select("message_id", "collateral_id").distinct())
    wanted = pairs.select("message_id")
    refs = pairs.where(F.col("collateral_id").isNotNull()).select("message_id", F.col("collateral_id").alias("item"))
    items = t.collaterals.select(F.col("collateral_id").alias("item"))
    return Fm.validate_messages(wanted, _catalog(t, environment), used, A.definitions_frame(spark, definitions),
                                refs, items)
