"""Extract-format operators on small rows built here, against hand-computed
and brute-force results."""

from __future__ import annotations

import random

import datetime as dt
import itertools

from pyspark.sql import functions as F

from campaignflow.plans import formats as Fm
from campaignflow.plans import audience as A

D1, D2 = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
FACTS = "file_name string, template_id string, extract_date date, names array<string>"
BASE = ["Lead_Key_Id", "Collateral_Id", "user.email"]


def _facts(spark):
    return spark.createDataFrame([
        ("f1", "T1", D1, BASE + ["user.firstname", "user.CustomAttribute.tier"]),
        ("f2", "T1", D2, BASE + ["user.FirstName", "user.CustomAttribute.Tier"]),   # same format, other case
        ("f3", "T2", D1, BASE + ["user.firstname", "user.CustomAttribute.tier"]),   # shares T1's format
        ("f4", "T2", D2, BASE + ["user.MemberAttribute.region", "user.CustomAttribute.score"]),  # T2's new format
        ("f5", None, D2, BASE),                                                      # undecodable name
        ("f6", "T3", D1, None),                                                      # no header
    ], FACTS)


def test_formats_are_case_blind_and_shared(spark):
    templates, formats = Fm.extract_formats(_facts(spark))
    got = {(r["template_id"], r["n_columns"], r["n_files"], r["is_current"])
           for r in Fm.template_formats(templates, formats).collect()}
    assert got == {("T1", 5, 2, True), ("T2", 5, 1, False), ("T2", 5, 1, True)}
    fm = {r["format_name"]: r["columns"] for r in formats.collect()}
    # Columns keep the spelling of the latest file.
    assert fm["lead_key_id|collateral_id|user.email|user.firstname|user.customattribute.tier"][-1] == \
        "user.CustomAttribute.Tier"
    assert len(fm) == 2


def test_current_format_is_the_latest_one(spark):
    templates, formats = Fm.extract_formats(_facts(spark))
    cur = {r["template_id"]: r["format_id"] for r in Fm.current_formats(templates).collect()}
    names = {r["format_id"]: r["format_name"] for r in formats.collect()}
    assert names[cur["T2"]].endswith("user.customattribute.score")


def _attached_inputs(spark):
    links = spark.createDataFrame([("T1", "C2"), ("T1", "C1"), ("T2", "C1"), ("T2", "C9")],
                                  "template_id string, collateral_id string")
    collaterals = spark.createDataFrame([("C1", "CT1"), ("C2", "CT2")], "collateral_id string, content_ref string")
    responses = spark.createDataFrame([("C1", 1), ("C1", 1), ("C2", 1), ("C2", 2), ("C9", 3), ("C1", 7),
                                       (None, 2), ("C2", None)], "collateral_id string, message_id long")
    catalog = spark.createDataFrame([("PROD", 1, "m1", "s1"), ("TEST", 2, "m2", "s2"), ("PROD", 3, "m3", "s3")],
                                    "environment string, id long, name string, subject string")
    return links, collaterals, Fm.message_attachments(responses), catalog


def test_attached_messages_keep_lowest_collateral(spark):
    links, collaterals, attachments, catalog = _attached_inputs(spark)
    got = sorted((r["template_id"], r["message_id"], r["collateral_id"], r["content_ref"])
                 for r in Fm.attached_messages(links, collaterals, attachments, catalog).collect())
    # C9 is no collateral; message 7 is not in the catalogue.
    assert got == [("T1", 1, "C1", "CT1"), ("T1", 2, "C2", "CT2"), ("T2", 1, "C1", "CT1")]


def test_attached_messages_brute_force(spark):
    links, collaterals, attachments, catalog = _attached_inputs(spark)
    L = [tuple(r) for r in links.collect()]
    C = {r[0]: r[1] for r in collaterals.collect()}
    M = [tuple(r) for r in attachments.collect()]
    ids = {r["id"] for r in catalog.collect()}
    best = {}
    for (t, c), (c2, m) in itertools.product(L, M):
        if c == c2 and c in C and m in ids:
            best[(t, m)] = min(best.get((t, m), c), c)
    got = {(r["template_id"], r["message_id"]): r["collateral_id"]
           for r in Fm.attached_messages(links, collaterals, attachments, catalog).collect()}
    assert got == best


def test_check_personalization(spark):
    templates, formats = Fm.extract_formats(_facts(spark))
    attached = spark.createDataFrame([("T1", 1), ("T2", 1), ("T2", 2)], "template_id string, message_id long")
    used = spark.createDataFrame([(1, "FirstName"), (1, " tier "), (2, "score"), (2, "city"), (2, None), (3, "x")],
                                 "message_id long, attribute string")
    got = sorted(tuple(r) for r in Fm.check_personalization(attached, used, templates, formats)
                 .select("template_id", "message_id", "attribute").collect())
    # T2 now writes region and score, so message 1's firstname and tier are missing there.
    assert got == [("T2", 1, "firstname"), ("T2", 1, "tier"), ("T2", 2, "city")]


def test_prune_keeps_used_always_and_member_columns(spark):
    templates, formats = Fm.extract_formats(_facts(spark))
    attached = spark.createDataFrame([("T1", 1), ("T2", 2)], "template_id string, message_id long")
    used = spark.createDataFrame([(1, "tier"), (2, "firstname")], "message_id long, attribute string")
    names = {r["format_id"]: r["format_name"] for r in formats.collect()}
    out = {}
    for r in Fm.prune_extract_formats(formats, templates, attached, used).collect():
        out.setdefault(names[r["format_id"]].split("|")[-1], []).append(
            (r["position"], r["old_position"], r["column"], r["reason"]))
    assert sorted(out["user.customattribute.tier"]) == [
        (1, 1, "Lead_Key_Id", "always"), (2, 2, "Collateral_Id", "always"), (3, 3, "user.email", "always"),
        (4, 5, "user.CustomAttribute.Tier", "used")]
    # Message 2 needs firstname, which T2's current format lacks; region is a member attribute.
    assert sorted(out["user.customattribute.score"]) == [
        (1, 1, "Lead_Key_Id", "always"), (2, 2, "Collateral_Id", "always"), (3, 3, "user.email", "always"),
        (4, 4, "user.MemberAttribute.region", "member")]


def test_derive_extract_formats(spark):
    messages = spark.createDataFrame([(1,), (2,), (2,)], "message_id long")
    used = spark.createDataFrame([(1, "Tier"), (1, "firstname"), (1, "city"), (1, "tier"), (3, "score")],
                                 "message_id long, attribute string")
    got = sorted(tuple(r) for r in Fm.derive_extract_formats(messages, used, ("A", "user.firstname")).collect())
    assert got == [(1, 1, "A"), (1, 2, "user.firstname"), (1, 3, "user.CustomAttribute.city"),
                   (1, 4, "user.CustomAttribute.tier"), (2, 1, "A"), (2, 2, "user.firstname")]


def test_validate_messages(spark):
    wanted = spark.createDataFrame([(1,), (2,), (9,), (None,), (1,)], "message_id long")
    catalog = spark.createDataFrame([(1,), (2,)], "id long")
    used = spark.createDataFrame([(1, "Region"), (2, "tier"), (9, "region")], "message_id long, attribute string")
    refs = spark.createDataFrame([(1, "C1"), (2, "C7"), (9, "C8")], "message_id long, item string")
    items = spark.createDataFrame([("C1",)], "item string")
    got = sorted(tuple(r) for r in Fm.validate_messages(wanted, catalog, used, A.definitions_frame(spark),
                                                        refs, items).collect())
    assert got == [(1, "ARCHIVED_ATTRIBUTE", "region"), (2, "MISSING_CONTENT", "C7"), (9, "UNKNOWN_MESSAGE", None)]


def test_change_related_data_counts_and_rows(spark):
    smap = "map<string,string>"
    records = spark.createDataFrame([
        ("d", "k1", {"tier": "silver", "n": "1"}), ("d", "k1", {"tier": "gold", "n": "2"}),
        ("d", "k2", {"tier": "silver"}), ("e", "k1", {"tier": "silver"})], f"dataset string, key string, data {smap}")
    changes = spark.createDataFrame([
        (1, "update", "d", "k1", {"tier": "silver"}, {"tier": "bronze", "new": "x"}),  # one row, no new column
        (2, "delete", "d", "k2", {}, None),
        (3, "insert", "d", "k3", None, {"tier": "gold"}),
        (4, "update", "d", "k1", {"tier": "none"}, {"tier": "x"}),                      # matches nothing
    ], f"seq int, action string, dataset string, key string, filters {smap}, data {smap}")
    rows, counts = A.change_related_data(records, changes)
    assert sorted((r["seq"], r["n_rows"]) for r in counts.collect()) == [(1, 1), (2, 1), (3, 1), (4, 0)]
    got = sorted((r["dataset"], r["key"], sorted(r["data"].items())) for r in rows.collect())
    assert got == [("d", "k1", [("n", "1"), ("tier", "bronze")]), ("d", "k1", [("n", "2"), ("tier", "gold")]),
                   ("d", "k3", [("tier", "gold")]), ("e", "k1", [("tier", "silver")])]


def test_related_data_changes_build_on_each_other(spark):
    smap = "map<string,string>"
    records = spark.createDataFrame([("d", "k", {"tier": "silver"})], f"dataset string, key string, data {smap}")
    changes = spark.createDataFrame([
        (30, "delete", "d", "k", {"tier": "gold"}, None),        # the updated row and the inserted one
        (10, "update", "d", "k", {"tier": "silver"}, {"tier": "bronze"}),
        (12, "update", "d", "k", {"tier": "bronze"}, {"tier": "gold"}),
        (20, "insert", "d", "k", None, {"tier": "gold"}),
        (40, "insert", "d", "k", None, {"tier": "gold"}),        # after the delete: stays
    ], f"seq int, action string, dataset string, key string, filters {smap}, data {smap}")
    rows, counts = A.change_related_data(records, changes)
    assert {r["seq"]: r["n_rows"] for r in counts.collect()} == {10: 1, 12: 1, 20: 1, 30: 2, 40: 1}
    assert [r["data"] for r in rows.collect()] == [{"tier": "gold"}]


def test_related_data_in_small_steps_equals_brute_force(spark):
    rng = random.Random(4)
    smap, values = "map<string,string>", ["x", "y", "z"]
    records = [("d", rng.choice("abc"), {"p": rng.choice(values), "q": rng.choice(values)}) for _ in range(30)]
    changes = [(seq, rng.choice(["insert", "update", "update", "delete"]), "d", rng.choice("aaaab"),
                {rng.choice("pq"): rng.choice(values) for _ in range(2)}, {rng.choice("pq"): rng.choice(values)}) for seq in range(40)]
    now, counts = [(d, k, dict(m)) for d, k, m in records], {}
    for seq, action, dataset, key, filters, data in changes:
        hit = [r for r in now if r[:2] == (dataset, key) and filters.items() <= r[2].items()]
        counts[seq] = 1 if action == "insert" else len(hit)
        if action == "insert":
            now.append((dataset, key, dict(data)))
        elif action == "delete":
            now = [r for r in now if not any(r is h for h in hit)]
        else:
            for r in hit:
                r[2].update({k: v for k, v in data.items() if k in r[2]})
    rng.shuffle(changes)
    rows, got = A.change_related_data(
        spark.createDataFrame(records, f"dataset string, key string, data {smap}"),
        spark.createDataFrame(changes, f"seq int, action string, dataset string, key string, filters {smap}, data {smap}"), step=7)
    assert {r["seq"]: r["n_rows"] for r in got.collect()} == counts
    flat = lambda found: sorted((d, k, sorted(m.items())) for d, k, m in found)
    assert flat(tuple(r) for r in rows.collect()) == flat(now)


def test_format_ids_are_stable_across_runs(spark):
    _, a = Fm.extract_formats(_facts(spark))
    _, b = Fm.extract_formats(_facts(spark).orderBy(F.desc("file_name")))
    assert sorted(r["format_id"] for r in a.collect()) == sorted(r["format_id"] for r in b.collect())
