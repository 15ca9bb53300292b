"""Audience and lead-quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.plans import audience as A
from campaignflow.plans import leads as L
from campaignflow.sources.tables import Tables


def resolve_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts indexed by every identifier, flagging identifiers shared by several contacts."""
    return A.resolve_contacts(Tables(spark, folder).contacts)


def validate_attributes(spark: SparkSession, folder: str, definitions=A.DEFAULT_DEFINITIONS) -> DataFrame:
    """Contact attribute values that are unknown, archived, not numeric or not allowed."""
    return A.validate_attributes(Tables(spark, folder).contacts, A.definitions_frame(spark, definitions))


def lead_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lead keys split over several natural leads, and natural leads shared by several keys."""
    return L.lead_key_violations(Tables(spark, folder).campaign_leads)


def apply_contact_changes(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Contacts after a batch of create, update and delete changes, plus one
    row per rejected change with its error code (``status`` tells them apart)."""
    contacts, rejects = A.apply_contact_changes(Tables(spark, folder).contacts, changes)
    kept = contacts.select("contact_id", "email", "mobile", "app_alias", "external_id",
                           F.lit("kept").alias("status"), F.lit(None).cast("string").alias("error"))
    bad = rejects.select("contact_id", "email", "mobile", "app_alias", "external_id",
                         F.lit("rejected").alias("status"), "error")
    return kept.unionByName(bad)


def merge_attributes(spark: SparkSession, folder: str, changes: DataFrame, mode: str = "update") -> DataFrame:
    """Contact attribute maps after merging ``changes`` (contact_id, attributes map)."""
    current = Tables(spark, folder).contacts.select("contact_id", A.attributes_map("attributes").alias("attributes"))
    return A.merge_attributes(current, changes, ["contact_id"], mode)


def suppress_blacklisted(spark: SparkSession, folder: str, recipients: DataFrame, entries: DataFrame) -> DataFrame:
    """Recipients with a ``suppressed`` flag: matched by a blacklisted address,
    domain or phone number, system-wide or for the recipient's group."""
    kept, suppressed = A.suppress_blacklisted(recipients, entries)
    return (kept.withColumn("suppressed", F.lit(False))
            .unionByName(suppressed.withColumn("suppressed", F.lit(True))))


def find_by_tags(spark: SparkSession, folder: str, wanted=("tier", "score")) -> DataFrame:
    """Contacts tagged with every wanted tag; a contact's tags are the names of
    its attributes that hold a value."""
    c = Tables(spark, folder).contacts
    tags = c.select(F.lit("contact").alias("entity_type"), F.col("contact_id").cast("string").alias("entity_id"),
                    F.transform(F.filter("attributes", lambda a: F.length(F.trim(a["value"])) > 0),
                                lambda a: a["name"]).alias("tags"))
    return A.find_by_tags(tags, wanted, "contact")


def find_groups_by_attributes(spark: SparkSession, folder: str,
                              wanted=(("environment", "PROD"),)) -> DataFrame:
    """Groups of the catalogue that carry all wanted attribute pairs: their
    names, categories and environments."""
    fetches = Tables(spark, folder).prepared_messages
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for name, c in (
        ("name", "group_name"), ("category", "group_category_name"), ("environment", "environment"))]))
    return A.find_groups_by_attributes(fetches.select("group_id", pairs), wanted)


def merge_duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per group of contacts that share an identifier."""
    return A.merge_duplicate_contacts(Tables(spark, folder).contacts)


def apply_memberships(spark: SparkSession, folder: str, events: DataFrame, double_opt_in: bool = True) -> DataFrame:
    """Membership state per (contact, group) after subscribe, confirm and unsubscribe events."""
    members = spark.createDataFrame([], "user_id long, group_id long")
    return A.apply_memberships(members, events, double_opt_in)


def merge_attribute_definitions(spark: SparkSession, folder: str, current: DataFrame,
                                wanted=A.DEFAULT_DEFINITIONS) -> DataFrame:
    """Attribute definitions after creating, reactivating and archiving, plus
    rejected rows (``error`` set)."""
    merged, rejects = A.merge_attribute_definitions(current, A.definitions_frame(spark, wanted))
    return (merged.withColumn("error", F.lit(None).cast("string"))
            .unionByName(rejects.select("name", "type", F.lit(None).cast("array<string>").alias("allowed"),
                                        F.lit(None).cast("boolean").alias("active"), "error")))


def observed_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute definitions as the contacts use them: per name, 'number' when
    every non-empty value is numeric, else 'string'; all active."""
    a = Tables(spark, folder).contacts.select(F.inline("attributes")).where(F.length(F.trim("value")) > 0)
    return (a.groupBy(F.lower("name").alias("name"))
            .agg(F.bool_and(F.col("value").rlike(A.DECIMAL_NUMBER)).alias("_num"))
            .select("name", F.when(F.col("_num"), "number").otherwise("string").alias("type"),
                    F.lit(None).cast("array<string>").alias("allowed"), F.lit(True).alias("active")))


def profile_records(spark: SparkSession, folder: str) -> DataFrame:
    """Related-data rows keyed by e-mail address: one row per contact with an
    address, its attributes as the data map.  Contacts sharing an address up
    to case share a key."""
    c = Tables(spark, folder).contacts.where(F.length(F.trim("email")) > 0)
    return c.select(F.lit("contact_profile").alias("dataset"), F.lower(F.trim("email")).alias("key"),
                    A.attributes_map("attributes").alias("data"))


def change_related_data(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Rows affected by each change (seq, action, dataset, key, n_rows) after
    applying ``changes`` to the contact-profile related data."""
    return A.change_related_data(profile_records(spark, folder), changes)[1]
