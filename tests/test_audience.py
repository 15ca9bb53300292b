"""Audience bulk operators on small rows built here (made-up contacts)."""

from __future__ import annotations

import datetime as dt

from campaignflow.plans import audience as A

CONTACTS = ("contact_id long, email string, mobile string, app_alias string, external_id string, "
            "attributes array<struct<name:string,value:string>>, updated_at timestamp_ntz")
CHANGES = "action string, contact_id long, email string, mobile string, app_alias string, external_id string, seq int"
T = dt.datetime(2024, 1, 1)


def contacts(spark):
    return spark.createDataFrame([
        (1, "a@x.com", None, None, None, [("tier", "gold")], T),
        (2, "b@x.com", "+100", None, None, [], T),
        (3, None, None, "al3", None, [], T),
    ], CONTACTS)


def test_contact_changes(spark):
    changes = spark.createDataFrame([
        ("update", 1, "A@X.com ", None, None, None, 1),   # own e-mail, other case: fine
        ("update", 1, "a1@x.com", None, None, None, 2),   # later change wins
        ("create", 9, "B@x.com", None, None, None, 1),    # e-mail of contact 2: taken
        ("create", 8, None, None, None, None, 1),         # no identifier
        ("delete", 7, None, None, None, None, 1),         # unknown contact
        ("delete", 3, None, None, None, None, 1),
        ("create", 6, None, "+600", None, None, 1),
    ], CHANGES)
    result, rejects = A.apply_contact_changes(contacts(spark), changes)
    got = {r["contact_id"]: (r["email"], r["mobile"], r["attributes"]) for r in result.collect()}
    assert set(got) == {1, 2, 6}
    assert got[1][0] == "a1@x.com" and [tuple(a) for a in got[1][2]] == [("tier", "gold")]
    assert got[6][:2] == (None, "+600")
    assert {r["contact_id"]: r["error"] for r in rejects.collect()} == {
        9: "IDENTIFIER_TAKEN", 8: "MISSING_IDENTIFIER", 7: "UNKNOWN_CONTACT"}


def test_contact_changes_apply_in_order(spark):
    changes = spark.createDataFrame([
        ("create", 5, "e@x.com", None, None, None, 1),
        ("update", 5, "e5@x.com", None, None, None, 2),    # the contact exists by now
        ("delete", 5, None, None, None, None, 3),
        ("update", 5, "late@x.com", None, None, None, 4),  # and is gone again
        ("create", 1, "z@x.com", None, None, None, 1),     # exists
        ("update", 1, "a1@x.com", None, None, None, 2),
    ], CHANGES)
    result, rejects = A.apply_contact_changes(contacts(spark), changes)
    assert {r["contact_id"]: r["email"] for r in result.collect()} == {1: "a1@x.com", 2: "b@x.com", 3: None}
    assert {(r["contact_id"], r["seq"]): r["error"] for r in rejects.collect()} == {
        (5, 4): "UNKNOWN_CONTACT", (1, 1): "DUPLICATE_CONTACT"}


def test_an_address_stays_with_its_contact_if_that_cannot_change(spark):
    changes = spark.createDataFrame([
        ("update", 1, "al3@x.com", None, "al3", None, 1),    # alias of contact 3: taken, so 1 keeps a@x.com
        ("update", 2, "a@x.com", None, None, None, 1),       # which 2 therefore cannot have
        ("create", 4, "b@x.com", None, None, None, 1),       # nor 4 the address that 2 keeps
    ], CHANGES)
    result, rejects = A.apply_contact_changes(contacts(spark), changes)
    assert {r["contact_id"]: r["email"] for r in result.collect()} == {1: "a@x.com", 2: "b@x.com", 3: None}
    assert {r["contact_id"]: r["error"] for r in rejects.collect()} == dict.fromkeys((1, 2, 4), "IDENTIFIER_TAKEN")


def test_swapped_addresses_are_accepted(spark):
    changes = spark.createDataFrame([("update", 1, "b@x.com", None, None, None, 1),
                                     ("update", 2, "a@x.com", None, None, None, 1)], CHANGES)
    result, rejects = A.apply_contact_changes(contacts(spark), changes)
    assert {r["contact_id"]: r["email"] for r in result.collect()} == {1: "b@x.com", 2: "a@x.com", 3: None}
    assert rejects.isEmpty()


def test_contacts_linked_through_others_merge(spark):
    later = T + dt.timedelta(days=1)
    rows = spark.createDataFrame([
        (7, " A@x.com", None, None, " x7 ", [("Tier", "gold"), ("tier", "silver"), ("n", None)], later),
        (3, "a@X.com ", "+1", None, None, [("TIER", "bronze"), ("n", "1"), (None, "lost")], T),
        (9, None, "+1", "al", "x9", [("n", "2")], T),
        (5, "  ", "", "", None, [], T), (6, "  ", None, "", None, [], T),     # blanks link nothing
        (8, "+1", None, None, None, [], T)], CONTACTS)                         # an address is no number
    got = {r["contact_id"]: tuple(r)[1:] for r in A.merge_duplicate_contacts(rows).collect()}
    assert got == {3: ([3, 7, 9], "a@x.com", "+1", "al", "x7", {"tier": "silver", "n": "2"}),
                   5: ([5], None, None, None, None, {}), 6: ([6], None, None, None, None, {}),
                   8: ([8], "+1", None, None, None, {})}


def test_find_by_tags_needs_every_tag(spark):
    tags = spark.createDataFrame([("contact", "1", ["Tier", "score", "x"]), ("contact", "2", ["tier"]), ("lead", "3", ["TIER", "score"]),
                                  ("contact", "4", [None])], "entity_type string, entity_id string, tags array<string>")
    assert sorted(r["entity_id"] for r in A.find_by_tags(tags, ["tier", "SCORE"]).collect()) == ["1", "3"]
    assert [r["entity_id"] for r in A.find_by_tags(tags, ["tier", "score"], "contact").collect()] == ["1"]


def test_groups_carry_all_wanted_pairs(spark):
    pairs = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "b", "z"), (2, "a", "x"), (2, "b", None)],
                                  "group_id long, name string, value string")

    def find(*wanted):
        return sorted(r[0] for r in A.find_groups_by_attributes(pairs, wanted).collect())

    assert find() == find(("a", "x")) == find(("a", "x"), ("a", "x")) == [1, 2]
    assert find(("a", "y"), ("a", "x"), ("b", "z")) == [1]
    assert find(("A", "x")) == []


def test_merge_attributes_update_and_replace(spark):
    current = contacts(spark).select("contact_id", A.attributes_map("attributes").alias("attributes"))
    changes = spark.createDataFrame([(1, {"score": "5"})], "contact_id long, attributes map<string,string>")
    upd = {r["contact_id"]: r["attributes"] for r in A.merge_attributes(current, changes, ["contact_id"]).collect()}
    rep = {r["contact_id"]: r["attributes"]
           for r in A.merge_attributes(current, changes, ["contact_id"], "replace").collect()}
    assert upd[1] == {"tier": "gold", "score": "5"} and rep[1] == {"score": "5"}
    assert upd[2] == {} and rep[2] == {}


def test_suppress_by_address_domain_and_phone(spark):
    recipients = spark.createDataFrame([(1, "a@x.com", None, 1), (2, "b@y.com", None, 2), (3, "c@y.com", None, 1),
                                        (4, None, "+1 (555) 01", 1), (5, "d@z.com", None, 1)],
                                       "contact_id long, email string, mobile string, group_id long")
    entries = spark.createDataFrame([("Address", " A@X.COM", None), ("domain", "@y.com", 2), ("phone", "+155501", None)],
                                    A.BLACKLIST_SCHEMA)
    kept, suppressed = A.suppress_blacklisted(recipients, entries)
    assert sorted(r["contact_id"] for r in suppressed.collect()) == [1, 2, 4]
    assert sorted(r["contact_id"] for r in kept.collect()) == [3, 5]


def test_memberships_double_opt_in(spark):
    events = spark.createDataFrame([
        (1, 10, "subscribe", T, 100), (1, 10, "confirm", T + dt.timedelta(hours=1), 100),
        (2, 10, "subscribe", T, 100),
        (3, 10, "subscribe", T, 100), (3, 10, "unsubscribe", T + dt.timedelta(days=1), 101)],
        "user_id long, group_id long, event string, at timestamp_ntz, message_id long")
    members = spark.createDataFrame([], "user_id long, group_id long")
    got = {r["user_id"]: r["state"] for r in A.apply_memberships(members, events, True).collect()}
    assert got == {1: "active", 2: "pending", 3: "unsubscribed"}
    got = {r["user_id"]: r["state"] for r in A.apply_memberships(members, events, False).collect()}
    assert got == {1: "active", 2: "active", 3: "unsubscribed"}


def test_memberships_apply_events_in_order(spark):
    def at(hours):
        return T + dt.timedelta(hours=hours)

    events = spark.createDataFrame([
        (1, 10, "subscribe", at(0), 100), (1, 10, "unsubscribe", at(1), 101), (1, 10, "confirm", at(2), 102),
        (2, 10, "subscribe", at(0), 100), (2, 10, "confirm", at(1), 101), (2, 10, "subscribe", at(2), 102),
        (3, 10, "subscribe", at(0), 100),
        (4, 10, "subscribe", at(0), 100), (4, 10, "unsubscribe", at(0), 101),
        (5, 10, "confirm", at(0), 100),
        (6, 10, "unsubscribe", at(0), 100), (6, 10, "subscribe", at(1), 101),
        (None, 10, "subscribe", at(0), 100)],
        "user_id long, group_id long, event string, at timestamp_ntz, message_id long")
    members = spark.createDataFrame([(3, 10), (6, 10), (7, 10)], "user_id long, group_id long")
    got = {r["user_id"]: (r["state"], r["message_id"]) for r in A.apply_memberships(members, events, True).collect()}
    assert got == {1: ("unsubscribed", 101), 2: ("active", 102), 3: ("active", 100), 4: ("unsubscribed", 101),
                   6: ("pending", 101), 7: ("active", None)}
