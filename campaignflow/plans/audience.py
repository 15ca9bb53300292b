"""Audience operators: contact identifiers, attribute checks and bulk changes.

Contacts carry identifiers (e-mail, mobile, app alias, external id) and a
list of named attributes.  The operators here index and validate them and
apply bulk changes as joins, returning the new state as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignflow.operators.components import connected_components
from campaignflow.operators.numbering import number_rows
from campaignflow.session import materialize

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

DEFINITION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("allowed", T.ArrayType(T.StringType())), T.StructField("active", T.BooleanType())])

# Attribute definitions used when the caller gives none: (name, type, allowed values, active).
DEFAULT_DEFINITIONS = (
    ("firstname", "string", None, True),
    ("lastname", "string", None, True),
    ("score", "number", None, True),
    ("tier", "enum", ["gold", "silver", "bronze"], True),
    ("region", "string", None, False),
)


def contact_identifiers(contacts: DataFrame) -> DataFrame:
    """(contact_id, id_type, value) for every non-empty identifier; e-mail is
    trimmed and lower-cased, the others trimmed."""
    ids = F.array(
        F.struct(F.lit("email").alias("id_type"), F.lower(F.trim("email")).alias("value")),
        F.struct(F.lit("mobile").alias("id_type"), F.trim("mobile").alias("value")),
        F.struct(F.lit("app_alias").alias("id_type"), F.trim("app_alias").alias("value")),
        F.struct(F.lit("external_id").alias("id_type"), F.trim("external_id").alias("value")))
    return (contacts.select("contact_id", F.inline(ids))
            .where(F.col("value").isNotNull() & (F.col("value") != "")))


def resolve_contacts(contacts: DataFrame) -> DataFrame:
    """One row per (identifier type, value): the sorted contact ids holding
    it and whether there are several."""
    ids = contact_identifiers(contacts).distinct()
    return (ids.groupBy("id_type", "value")
            .agg(F.array_sort(F.collect_list("contact_id")).alias("contact_ids"))
            .withColumn("ambiguous", F.size("contact_ids") > 1))


def definitions_frame(spark, definitions=DEFAULT_DEFINITIONS) -> DataFrame:
    return spark.createDataFrame([tuple(d) for d in definitions], DEFINITION_SCHEMA)


def validate_attributes(contacts: DataFrame, definitions: DataFrame) -> DataFrame:
    """Attribute values that are unknown, archived, not a number where a
    number is defined, or outside an enumeration; NULL values pass.
    """
    attrs = contacts.select("contact_id", F.posexplode("attributes").alias("_p", "_a")).select(
        "contact_id", (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_a.name").alias("name"), F.col("_a.value").alias("value"))
    defs = definitions.select(F.lower("name").alias("_k"), F.col("type").alias("_type"),
                              F.col("allowed").alias("_allowed"), F.col("active").alias("_active"))
    joined = attrs.join(defs, F.lower(attrs["name"]) == defs["_k"], "left")
    issue = (F.when(F.col("value").isNull(), F.lit(None).cast("string"))
             .when(F.col("_k").isNull(), "unknown")
             .when(~F.coalesce(F.col("_active"), F.lit(False)), "archived")
             .when((F.col("_type") == "number") & ~F.trim("value").rlike(DECIMAL_NUMBER), "not_number")
             .when((F.col("_type") == "enum") & ~F.coalesce(F.array_contains("_allowed", F.col("value")), F.lit(False)),
                   "not_allowed"))
    return (joined.select("contact_id", "position", "name", "value", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def attributes_map(c: str | Column = "attributes") -> Column:
    """An attribute list as a map; the last of repeated names wins."""
    arr = F.col(c) if isinstance(c, str) else c
    rev = F.reverse(arr)
    firsts = F.filter(rev, lambda a, i: F.array_position(F.transform(rev, lambda x: x["name"]), a["name"]) == i + 1)
    return F.map_from_entries(F.transform(firsts, lambda a: F.struct(a["name"].alias("key"), a["value"].alias("value"))))


def merge_attributes(current: DataFrame, changes: DataFrame, keys: Sequence[str], mode: str = "update") -> DataFrame:
    """Apply attribute changes: 'update' keeps attributes the change does
    not mention, 'replace' drops them.  Both sides carry ``keys`` and an
    ``attributes`` map; rows without a change are unchanged."""
    if mode not in ("update", "replace"):
        raise ValueError(f"unknown mode {mode!r}")
    ch = changes.select(*keys, F.col("attributes").alias("_new"))
    joined = current.join(ch, list(keys), "left")
    if mode == "replace":
        merged = F.coalesce(F.col("_new"), F.col("attributes"))
    else:
        kept = F.map_filter("attributes", lambda k, v: ~F.array_contains(F.map_keys("_new"), k))
        merged = F.when(F.col("_new").isNull(), F.col("attributes")).otherwise(F.map_concat(kept, F.col("_new")))
    return joined.withColumn("attributes", merged).drop("_new")


BLACKLIST_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("pattern", T.StringType()),
    T.StructField("group_id", T.LongType())])


def suppress_blacklisted(recipients: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, suppressed): recipients (contact_id, email, mobile, group_id)
    matched by a blacklist entry of type 'address', 'domain' or 'phone',
    system-wide (NULL group) or for the recipient's group.  One equi-join per
    entry type, on the normalised address, domain or number."""
    norm = recipients.select(
        "*", F.lower(F.trim("email")).alias("_addr"),
        F.lower(F.substring_index(F.trim("email"), "@", -1)).alias("_dom"),
        F.regexp_replace("mobile", r"[^0-9+]", "").alias("_tel"))
    e = entries.select(F.lower(F.trim("type")).alias("_t"), "pattern", F.col("group_id").alias("_g"))
    hits = None
    for kind, col, key in (("address", "_addr", F.lower(F.trim("pattern"))),
                           ("domain", "_dom", F.lower(F.trim(F.regexp_replace("pattern", "^@", "")))),
                           ("phone", "_tel", F.regexp_replace("pattern", r"[^0-9+]", ""))):
        ek = e.where(F.col("_t") == kind).select(key.alias("_k"), "_g").distinct()
        m = norm.join(ek, (norm[col] == ek["_k"]) & (ek["_g"].isNull() | (ek["_g"] == norm["group_id"])),
                      "left_semi")
        hits = m if hits is None else hits.unionByName(m)
    cols = recipients.columns
    suppressed = hits.select(*cols).distinct()
    gone = suppressed.select(F.col("contact_id").alias("_id"), F.col("group_id").alias("_group")).distinct()
    kept = norm.join(gone, norm["contact_id"].eqNullSafe(gone["_id"]) & norm["group_id"].eqNullSafe(gone["_group"]),
                     "left_anti").select(*cols)
    return kept, suppressed


def find_by_tags(tags: DataFrame, wanted: Sequence[str], entity_type: str | None = None) -> DataFrame:
    """Entities (entity_type, entity_id) carrying all the wanted tags
    (case-blind).  ``tags`` holds one array of tags per entity."""
    want = sorted({w.lower() for w in wanted})
    t = tags if entity_type is None else tags.where(F.col("entity_type") == entity_type)
    have = F.array_distinct(F.transform("tags", lambda x: F.lower(x)))
    return t.where(F.size(F.array_except(F.array(*[F.lit(w) for w in want]), have)) == 0) \
        .select("entity_type", "entity_id")


def find_groups_by_attributes(attributes: DataFrame, wanted: Sequence[tuple[str, str]]) -> DataFrame:
    """Groups that carry every wanted (name, value) pair; no pairs find every group.

    ``attributes`` holds one row (group_id, name, value) per pair of a group;
    a name may carry several values, and repeated rows do not matter.
    """
    pairs = sorted(set(wanted))
    if not pairs:
        return attributes.select("group_id").distinct()
    carried = [F.bool_or((F.col("name") == name) & (F.col("value") == value)) for name, value in pairs]
    found = attributes.groupBy("group_id").agg(*[c.alias(f"_{i}") for i, c in enumerate(carried)])
    return found.where(" and ".join(f"_{i}" for i in range(len(pairs)))).select("group_id")


def merge_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """One profile per group of contacts that share an e-mail address, mobile
    number or app alias, directly or through others.

    Addresses are trimmed and lower-cased, the other identifiers trimmed; blank
    ones link nothing.  ``merged_ids`` lists the contacts in ascending order, the first
    is the profile's id.  Each identifier and attribute (by lower-cased name) comes from
    the latest contact that has one, by update time and then id; within a
    contact the last of repeated attributes counts.
    """
    def filled(value: Column) -> Column:
        return F.when(F.trim(value) != "", F.trim(value))

    clean = contacts.select("contact_id", "updated_at", "attributes", filled(F.lower("email")).alias("email"),
                            *[filled(F.col(c)).alias(c) for c in ("mobile", "app_alias", "external_id")])
    held = clean.select("contact_id", F.posexplode(F.array("email", "mobile", "app_alias")).alias("type", "value")).dropna()
    shared = (held.groupBy("type", "value").agg(F.min("contact_id").alias("first"), F.max("contact_id").alias("last"))
              .where("first < last").drop("last"))
    groups = connected_components(held.join(shared, ["type", "value"]).select("contact_id", "first"))
    member = (clean.join(groups, F.col("contact_id") == F.col("node"), "left")
              .withColumn("group", F.coalesce("component", "contact_id")))

    newest = F.struct("updated_at", "contact_id")
    profile = member.groupBy("group").agg(
        F.array_sort(F.collect_set("contact_id")).alias("merged_ids"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("updated_at", "contact_id", c)))[c].alias(c)
          for c in ("email", "mobile", "app_alias", "external_id")])
    values = (member.select("group", newest.alias("newest"), F.posexplode("attributes").alias("place", "a"))
              .select("group", "newest", "place", F.lower("a.name").alias("name"), F.col("a.value").alias("value"))
              .dropna(subset=["name", "value"]))
    merged = (values.groupBy("group", "name").agg(F.max_by("value", F.struct("newest", "place")).alias("value"))
              .groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("attributes")))
    none = F.create_map().cast("map<string,string>")
    return profile.join(merged, "group", "left").select(
        F.col("group").alias("contact_id"), "merged_ids", "email", "mobile", "app_alias", "external_id",
        F.coalesce("attributes", none).alias("attributes"))


IDENTIFIERS = ("email", "mobile", "app_alias", "external_id")


def _held_identifiers(contacts: DataFrame) -> DataFrame:
    """(type, value) of the identifiers that must be unique, beside the other columns."""
    forms = F.array(F.lower(F.trim("email")), F.trim("mobile"), F.trim("app_alias"))
    return contacts.select("contact_id", "changed", F.posexplode(forms).alias("type", "value")).where("value != ''")


def apply_contact_changes(contacts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply create/update/delete changes (action, contact_id, email, mobile,
    app_alias, external_id, seq) to contacts, those of a contact in order of ``seq``.

    Returns (contacts, rejects).  A change is rejected alone when a create or
    update has no e-mail, mobile or alias (MISSING_IDENTIFIER), when the contact to
    update or delete does not exist at that point (UNKNOWN_CONTACT) or the one to
    create does (DUPLICATE_CONTACT).

    E-mail (case-blind), mobile and alias stay unique: contacts are compared as they are after
    all their changes, and of changed contacts that share one the smallest id keeps it, unless
    an unchanged contact has it.  The last change of the others is rejected as IDENTIFIER_TAKEN, with
    it the contact's whole batch, so the contact stays as it was; this repeats while that brings back an
    identifier that another contact took over.  Identifiers that unchanged contacts already share stay.
    """
    action = F.lower(F.trim("action"))
    known = contacts.select("contact_id", F.lit(True).alias("_known"))
    steps = changes.join(known, "contact_id", "left").withColumn("action", action)
    nothing = (F.col("action") != "delete") & F.coalesce(*IDENTIFIERS[:3]).isNull()
    after = F.when(nothing, None).when(F.col("action") == "create", True).when(F.col("action") == "delete", False)
    earlier = Window.partitionBy("contact_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(after, ignorenulls=True).over(earlier), "_known", F.lit(False))
    error = (F.when(nothing, "MISSING_IDENTIFIER")
             .when((F.col("action") == "create") & exists, "DUPLICATE_CONTACT")
             .when((F.col("action") != "create") & ~exists, "UNKNOWN_CONTACT"))
    steps = materialize(steps.select("contact_id", "action", *IDENTIFIERS, "seq", error.alias("error")))
    last = (steps.where("error is null").groupBy("contact_id")
            .agg(F.max(F.struct("seq", "action", *IDENTIFIERS)).alias("_last")).select("contact_id", "_last.*"))

    taken = materialize(last.select("contact_id").limit(0))
    while True:
        good = last.join(taken, "contact_id", "left_anti")
        now = (contacts.join(good, "contact_id", "left_anti").select("contact_id", *IDENTIFIERS, F.lit(False).alias("changed"))
               .unionByName(good.where("action != 'delete'").select("contact_id", *IDENTIFIERS, F.lit(True).alias("changed"))))
        held = _held_identifiers(now)
        owner = held.groupBy("type", "value").agg(F.min(F.struct("changed", "contact_id")).alias("owner"))
        late = (held.where("changed").join(owner, ["type", "value"]).where("contact_id != owner.contact_id")
                .select("contact_id").distinct())
        late = materialize(late)
        if late.isEmpty():
            break
        taken = materialize(taken.unionByName(late))

    rejects = steps.where("error is not null").unionByName(
        last.join(taken, "contact_id", "left_semi").withColumn("error", F.lit("IDENTIFIER_TAKEN")))
    # Changes carry identifiers only: an updated contact keeps its other
    # columns, a created one starts with none of them.
    others = contacts.drop(*IDENTIFIERS)
    changed = good.where("action != 'delete'").select("contact_id", *IDENTIFIERS).join(others, "contact_id", "left")
    return contacts.join(good, "contact_id", "left_anti").unionByName(changed.select(*contacts.columns)), rejects


def apply_memberships(members: DataFrame, events: DataFrame, double_opt_in: bool = False) -> DataFrame:
    """Membership state per (user, group) after subscribe, confirm and
    unsubscribe events (user_id, group_id, event, at, message_id).

    Events apply in time order; at equal times subscribing comes first and
    unsubscribing last.  With double opt-in a subscription is 'pending' until
    a later 'confirm'; who is active stays so until they unsubscribe, and a
    confirm without an open subscription changes nothing.  ``changed_at`` and
    ``message_id`` are those of the latest event that supports the state
    (NULL for members without one).  Rows without a user or a group are ignored.
    """
    key = ["user_id", "group_id"]
    order = F.array_position(F.array(*map(F.lit, ("subscribe", "confirm", "unsubscribe"))), F.lower(F.trim("event")))
    ev = (events.dropna(subset=key).select(*key, order.alias("_kind"), F.struct("at", order.alias("kind"), "message_id").alias("_when"))
          .where("_kind > 0"))
    left = ev.where("_kind = 3").groupBy(*key).agg(F.max("_when").alias("_left"))
    since = ev.join(left, key, "left").where("_left is null or _when > _left")
    opened = since.groupBy(*key).agg(
        F.min(F.when(F.col("_kind") == 1, F.col("_when"))).alias("_subscribed"),
        F.max(F.when(F.col("_kind") == 2, F.col("_when"))).alias("_confirmed"), F.max("_when").alias("_last"))
    known = members.dropna(subset=key).select(*key).distinct().withColumn("_member", F.lit(True))
    joined = known.join(left, key, "full").join(opened, key, "full")
    stayed = F.col("_member").isNotNull() & F.col("_left").isNull()
    subscribed = F.col("_subscribed").isNotNull()
    confirmed = F.coalesce(F.col("_confirmed") > F.col("_subscribed"), F.lit(False)) if double_opt_in else F.lit(True)
    state = (F.when(stayed | (subscribed & confirmed), "active").when(subscribed, "pending")
             .when(F.col("_left").isNotNull(), "unsubscribed"))
    change = F.when(stayed | subscribed, F.col("_last")).otherwise(F.col("_left"))
    return (joined.select(*key, state.alias("state"), change["at"].alias("changed_at"), change["message_id"].alias("message_id"))
            .where("state is not null"))


def merge_attribute_definitions(current: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(definitions, rejects): new names are created, listed ones
    reactivated, unlisted ones archived.  A type change is rejected for that
    row only; an enumeration may only gain values."""
    c = current.select(F.lower("name").alias("_k"), *[F.col(x).alias(f"c_{x}") for x in ("name", "type", "allowed", "active")])
    w = wanted.select(F.lower("name").alias("_k"), *[F.col(x).alias(f"w_{x}") for x in ("name", "type", "allowed")])
    j = c.join(w, "_k", "full")
    type_change = F.col("c_name").isNotNull() & F.col("w_name").isNotNull() & (F.col("c_type") != F.col("w_type"))
    lost = F.size(F.array_except(F.coalesce("c_allowed", F.array().cast("array<string>")),
                                 F.coalesce("w_allowed", F.array().cast("array<string>")))) > 0
    enum_shrink = F.col("c_name").isNotNull() & F.col("w_name").isNotNull() & (F.col("c_type") == "enum") & lost
    err = F.when(type_change, "TYPE_CHANGE").when(enum_shrink, "ENUM_VALUES_REMOVED")
    j = j.withColumn("error", err)
    ok = j.where(F.col("error").isNull())
    merged = ok.select(
        F.coalesce("c_name", "w_name").alias("name"), F.coalesce("w_type", "c_type").alias("type"),
        F.when(F.col("w_name").isNotNull(), F.col("w_allowed")).otherwise(F.col("c_allowed")).alias("allowed"),
        F.col("w_name").isNotNull().alias("active"))
    kept_bad = j.where(F.col("error").isNotNull() & F.col("c_name").isNotNull()).select(
        F.col("c_name").alias("name"), F.col("c_type").alias("type"), F.col("c_allowed").alias("allowed"),
        F.col("c_active").alias("active"))
    rejects = j.where(F.col("error").isNotNull()).select(F.col("w_name").alias("name"), F.col("w_type").alias("type"),
                                                          "error")
    return merged.unionByName(kept_bad), rejects


def change_related_data(records: DataFrame, changes: DataFrame, step: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """(records, counts): apply changes (seq, action, dataset, key, filters
    map, data map) to related-data rows (dataset, key, data map).

    A change selects the rows of its dataset and key whose data holds every
    filter pair.  'insert' adds a row, 'update' overlays its data on the
    selected rows (existing columns only), 'delete' removes them.  Changes
    apply in order of ``seq``, each to the rows as the ones before left them; counts report the
    rows each change affected, 0 when its filters match nothing.

    What happens to a row depends on that row alone.  Each takes the changes of its key in steps of
    at most ``step`` changes, with the rows written in between, so no list grows with the key.  Rows
    whose key has no further changes take no part in later steps, and the rows of a key may lie in
    any number of tasks.
    """
    text_map = "map<string,string>"
    no_pairs = F.create_map().cast(text_map)
    key = ["dataset", "key"]
    ch = changes.select(F.col("seq").cast("bigint").alias("seq"), F.lower(F.trim("action")).alias("action"), *key,
                        F.coalesce("filters", no_pairs).alias("filters"), F.coalesce("data", no_pairs).alias("data"))
    numbered = number_rows(ch.where("action != 'insert'"), key, ["seq"]).withColumn(
        "_step", F.expr(f"(number - 1) div {step}").cast("int"))
    last = numbered.groupBy(*key).agg(F.max("_step").alias("_last"))
    lists = materialize(numbered.groupBy(*key, "_step").agg(
        F.array_sort(F.collect_list(F.struct("seq", "action", "filters", "data")),
                     lambda a, b: F.signum(a["seq"] - b["seq"]).cast("int")).alias("_changes")).join(last, key))
    rows = records.select(*key, "data", F.lit(None).cast("bigint").alias("_since")).unionByName(
        ch.where("action = 'insert'").select(*key, "data", F.col("seq").alias("_since")))

    def apply(row: Column, change: Column) -> Column:
        selected = row["alive"] & F.forall(F.map_entries(change["filters"]), lambda e: F.coalesce(
            F.try_element_at(row["data"], e["key"]) == e["value"], F.lit(False)))
        overlaid = F.transform_values(row["data"], lambda name, value: F.when(
            F.map_contains_key(change["data"], name), F.try_element_at(change["data"], name)).otherwise(value))
        return F.when(selected, F.struct(
            F.when(change["action"] == "update", overlaid).otherwise(row["data"]).alias("data"),
            (change["action"] != "delete").alias("alive"),
            F.concat(row["hits"], F.array(change["seq"])).alias("hits"))).otherwise(row)

    start = F.struct("data", F.lit(True).alias("alive"), F.array().cast("array<bigint>").alias("hits")).cast(
        f"struct<data:{text_map},alive:boolean,hits:array<bigint>>")
    later = F.filter("_changes", lambda c: F.col("_since").isNull() | (c["seq"] > F.col("_since")))
    finished, hits = [], []
    for number in range((lists.agg(F.max("_step")).first()[0] or 0) + 1):
        now = lists.where(F.col("_step") == number).drop("_step")
        done = materialize(rows.join(now, key, "left").select(
            *key, "_since", F.when(F.col("_changes").isNull(), start).otherwise(F.aggregate(later, start, apply)).alias("_row"),
            F.coalesce(F.col("_last") > number, F.lit(False)).alias("_more")))
        hits.append(done.select(F.explode("_row.hits").alias("seq")).groupBy("seq").agg(F.count("*").alias("_n")))
        alive = done.where("_row.alive").select(*key, "_row.data", "_since", "_more")
        finished.append(alive.where("not _more").select(*key, "data"))
        rows = alive.where("_more").drop("_more")
    counts = ch.join(reduce(DataFrame.unionByName, hits), "seq", "left").select(
        "seq", "action", *key, F.when(F.col("action") == "insert", 1).otherwise(F.coalesce("_n", F.lit(0)))
        .cast("long").alias("n_rows"))
    return reduce(DataFrame.unionByName, finished), counts
