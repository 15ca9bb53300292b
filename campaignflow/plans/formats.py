"""Extract formats: the columns each output template delivers, the messages
attached to each template, and the attributes those messages need.

An extract format is the ordered list of header names an output template
writes into its extract files.  Formats are identified by their case-blind
column list, so two templates that write the same header share a format and
a change of header spelling case does not make a new one.  A format column
delivers an attribute when it is a ``user.`` column; the attribute is the part
after its last dot, compared case-blind.

Every operator here is a chain of joins and aggregations.  The tables they
build (formats, template links, attribute usage) have one row per template,
format, message or (message, attribute), so they are small next to the lead
and response tables they are derived from; the derivations pre-aggregate
with map-side combine before any shuffle, and the joins between the small
tables are left to adaptive execution, which broadcasts by measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.plans.delivery import collateral_value

# Columns every extract keeps whatever its messages use: lead key,
# collateral and e-mail address.
ALWAYS_KEEP = ("lead_key_id", "collateral_id", "user.email")
# Header prefix of member attributes, which the service does not report as
# used by any message, so pruning keeps them.
MEMBER_PREFIX = "user.memberattribute."
# Skeleton of a derived format: the columns every derived extract starts with.
SKELETON = ("Lead_Key_Id", "Collateral_Id", "user.email", "user.firstname", "user.lastname")
# Header prefix given to the attributes a derived format adds.
ATTRIBUTE_PREFIX = "user.CustomAttribute."


def attribute_of(column: Column) -> Column:
    """The attribute a header column delivers, lower-cased: the part after the
    last dot of a ``user.`` column; NULL for other columns."""
    lc = F.lower(F.trim(column))
    return F.when(lc.startswith("user."), F.regexp_extract(lc, r"([^.]+)$", 1))


def format_key(names: Column) -> Column:
    """The case-blind column list that identifies a format."""
    return F.transform(names, lambda n: F.lower(F.trim(n)))


def extract_formats(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(templates, formats) observed in extract files.

    ``facts`` has one row per file (``template_id``, ``extract_date``,
    ``names``).  ``templates`` has one row per (template, format) with the
    number of files and the last extract date; ``formats`` one row per format
    (``format_id``, ``format_name``, ``columns``).  The format id is a 64-bit
    hash of the case-blind column list; its name is that list joined by
    ``|``.  Columns keep the spelling of the format's latest file.
    """
    f = (facts.where(F.col("template_id").isNotNull() & F.col("names").isNotNull())
         .withColumn("_key", format_key(F.col("names"))))
    f = f.withColumn("format_id", F.xxhash64(F.concat_ws("\u001f", "_key")))
    templates = f.groupBy("template_id", "format_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        F.max("extract_date").alias("last_extract_date"))
    formats = f.groupBy("format_id").agg(
        F.max_by(F.col("names"), F.struct(F.col("extract_date"), F.col("file_name"))).alias("columns"),
        F.first("_key").alias("_key")).select(
        "format_id", F.concat_ws("|", "_key").alias("format_name"), "columns")
    return templates, formats


def current_formats(templates: DataFrame) -> DataFrame:
    """The format each template writes now: the one of its latest extract
    (ties go to the greater format id)."""
    return templates.groupBy("template_id").agg(
        F.max_by("format_id", F.struct("last_extract_date", "format_id")).alias("format_id"))


def template_formats(templates: DataFrame, formats: DataFrame) -> DataFrame:
    """Extract format id and name of each output template, with its column
    count, file count and whether it is the template's current format."""
    cur = current_formats(templates).withColumn("is_current", F.lit(True))
    return (templates.join(formats, "format_id")
            .join(cur, ["template_id", "format_id"], "left")
            .select("template_id", "format_id", "format_name", F.size("columns").alias("n_columns"),
                    "n_files", "last_extract_date",
                    F.coalesce("is_current", F.lit(False)).alias("is_current")))


def template_collaterals(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct (template, collateral) pairs of the extract records: which
    collaterals each template delivers."""
    pairs = records.select("file_name", collateral_value(F.col("fields")).alias("collateral_id")) \
        .where(F.col("collateral_id").isNotNull()).distinct()
    return (pairs.join(facts.select("file_name", "template_id"), "file_name")
            .where(F.col("template_id").isNotNull())
            .select("template_id", "collateral_id").distinct())


def message_attachments(responses: DataFrame) -> DataFrame:
    """Distinct (collateral, message) pairs: a response to a message that
    carries a collateral shows the collateral attached to the message."""
    return (responses.where(F.col("collateral_id").isNotNull() & F.col("message_id").isNotNull())
            .select("collateral_id", "message_id").distinct())


def attached_messages(links: DataFrame, collaterals: DataFrame, attachments: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    """Catalogue messages of every environment attached to each template, keeping the lowest
    collateral id per (template, message).

    Template -> collateral (``links``) -> collateral row (``collaterals``)
    -> message (``attachments``) -> catalogue row (``catalog``).  Collaterals
    and messages unknown to their tables drop out.
    """
    known = collaterals.select("collateral_id", "content_ref")
    chain = (links.join(known, "collateral_id")
             .join(attachments, "collateral_id")
             .join(catalog.select(F.col("id").alias("message_id")).distinct(), "message_id", "left_semi"))
    lowest = chain.groupBy("template_id", "message_id").agg(
        F.min_by(F.struct("collateral_id", "content_ref"), F.col("collateral_id")).alias("_c"))
    return (lowest.join(catalog.select("environment", F.col("id").alias("message_id"),
                                       F.col("name").alias("message_name"), "subject"), "message_id")
            .select("template_id", "environment", "message_id", F.col("_c.collateral_id").alias("collateral_id"),
                    F.col("_c.content_ref").alias("content_ref"), "message_name", "subject"))


def delivered_attributes(formats: DataFrame) -> DataFrame:
    """(format_id, attribute) for every attribute a format delivers."""
    return (formats.select("format_id", F.explode("columns").alias("column"))
            .select("format_id", attribute_of(F.col("column")).alias("attribute"))
            .where(F.col("attribute").isNotNull()).distinct())


def _usage(used: DataFrame) -> DataFrame:
    return (used.select("message_id", F.lower(F.trim("attribute")).alias("attribute"))
            .where(F.col("attribute").isNotNull() & (F.col("attribute") != "")).distinct())


def check_personalization(attached: DataFrame, used: DataFrame, templates: DataFrame,
                          formats: DataFrame) -> DataFrame:
    """Attributes a message uses in its content that the current extract
    format of a template it is attached to does not deliver:
    (template_id, format_id, message_id, attribute)."""
    tm = attached.select("template_id", "message_id").distinct().join(current_formats(templates), "template_id")
    needs = tm.join(_usage(used), "message_id")
    return (needs.join(delivered_attributes(formats), ["format_id", "attribute"], "left_anti")
            .select("template_id", "format_id", "message_id", "attribute"))


def prune_extract_formats(formats: DataFrame, templates: DataFrame, attached: DataFrame, used: DataFrame,
                          always_keep: Sequence[str] = ALWAYS_KEEP) -> DataFrame:
    """Extract formats trimmed to the columns some attached message uses,
    plus the always-keep columns and member attributes.

    One row per kept column: (format_id, position, old_position, column,
    reason), where reason is 'always', 'member' or 'used' and positions are
    1-based; the order of the kept columns is unchanged.
    """
    keep = [k.lower() for k in always_keep]
    cols = formats.select("format_id", F.posexplode("columns").alias("_p", "column")) \
        .withColumn("attribute", attribute_of(F.col("column")))
    needed = (current_formats(templates).join(attached.select("template_id", "message_id").distinct(), "template_id")
              .join(_usage(used), "message_id").select("format_id", "attribute").distinct()
              .withColumn("_used", F.lit(True)))
    lc = F.lower(F.trim("column"))
    reason = (F.when(lc.isin(*keep), "always").when(lc.startswith(MEMBER_PREFIX), "member")
              .when(F.col("_used"), "used"))
    kept = cols.join(needed, ["format_id", "attribute"], "left").withColumn("reason", reason) \
        .where(F.col("reason").isNotNull())
    w = Window.partitionBy("format_id").orderBy("_p")
    return kept.select("format_id", F.row_number().over(w).alias("position"),
                       (F.col("_p") + 1).alias("old_position"), "column", "reason")


def derive_extract_formats(messages: DataFrame, used: DataFrame,
                           skeleton: Sequence[str] = SKELETON) -> DataFrame:
    """An extract format per message: the skeleton columns, then one
    ``user.CustomAttribute.<attribute>`` column per attribute the message
    uses that the skeleton does not deliver, in attribute order.

    ``messages`` has one row per wanted message (``message_id``).  Output:
    (message_id, position, column), positions 1-based.
    """
    ids = messages.select("message_id").distinct()
    base = ids.select("message_id", F.posexplode(F.array(*[F.lit(s) for s in skeleton])).alias("_p", "column")) \
        .select("message_id", F.lit(0).alias("_part"), "_p", F.lit(None).cast("string").alias("_a"), "column")
    in_skeleton = {s.lower().rsplit(".", 1)[-1] for s in skeleton if s.lower().startswith("user.")}
    extra = (_usage(used).join(ids, "message_id", "left_semi")
             .where(~F.col("attribute").isin(*sorted(in_skeleton)))
             .select("message_id", F.lit(1).alias("_part"), F.lit(0).alias("_p"), F.col("attribute").alias("_a"),
                     F.concat(F.lit(ATTRIBUTE_PREFIX), "attribute").alias("column")))
    w = Window.partitionBy("message_id").orderBy("_part", "_p", "_a")
    return base.unionByName(extra).select("message_id", F.row_number().over(w).alias("position"), "column")


def validate_messages(wanted: DataFrame, catalog: DataFrame, used: DataFrame, definitions: DataFrame,
                      content_refs: DataFrame, content_items: DataFrame) -> DataFrame:
    """Problems of the wanted messages: (message_id, issue, detail).

    'UNKNOWN_MESSAGE' when the catalogue has no such id; for known messages,
    'MISSING_CONTENT' for each content item it references that does not
    exist, and 'ARCHIVED_ATTRIBUTE' for each attribute it uses whose
    definition is archived.
    """
    ids = wanted.select("message_id").where(F.col("message_id").isNotNull()).distinct()
    cat_ids = catalog.select(F.col("id").alias("message_id")).distinct()
    unknown = ids.join(cat_ids, "message_id", "left_anti").select(
        "message_id", F.lit("UNKNOWN_MESSAGE").alias("issue"), F.lit(None).cast("string").alias("detail"))
    known = ids.join(cat_ids, "message_id", "left_semi")
    missing = (content_refs.select("message_id", "item").where(F.col("item").isNotNull()).distinct()
               .join(known, "message_id", "left_semi")
               .join(content_items.select("item").distinct(), "item", "left_anti")
               .select("message_id", F.lit("MISSING_CONTENT").alias("issue"), F.col("item").cast("string").alias("detail")))
    archived_names = definitions.where(~F.coalesce(F.col("active"), F.lit(True))) \
        .select(F.lower(F.trim("name")).alias("attribute")).distinct()
    archived = (_usage(used).join(known, "message_id", "left_semi").join(archived_names, "attribute")
                .select("message_id", F.lit("ARCHIVED_ATTRIBUTE").alias("issue"), F.col("attribute").alias("detail")))
    return unknown.unionByName(missing).unionByName(archived)
