"""Rules that the default jobs do not use, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from campaignflow.plans import audience as A
from campaignflow.plans import coupons as C
from campaignflow.plans import outputs as O

AT = dt.datetime(2024, 5, 1)


def test_average_supply_splits_the_pool_over_its_collaterals(spark):
    codes = spark.createDataFrame([(1, 9, f"c{i}", 1, 1, "UN") for i in range(7)] + [(2, 9, "x", 1, 1, "UN")],
                                  "incentive long, program int, code string, code_source int, legal_entity smallint, status string")
    demand = spark.createDataFrame([("m", "a", 1, 9)] * 4 + [("m", "b", 1, 9)] * 3 + [("m", "c", 2, 9), ("m", "d", 3, 9)],
                                   "communication_id string, collateral_id string, incentive long, program int")
    rows = lambda rule: sorted((r["collateral_id"], r["n_codes"], r["n_leads"], r["short"]) for r in C.check_supply(codes, demand, rule).collect())
    assert rows("average") == [("a", 3, 4, True), ("b", 3, 3, False), ("c", 1, 1, False), ("d", 0, 1, True)]
    assert rows("pooled") == [("a", 7, 4, False), ("b", 7, 3, False), ("c", 1, 1, False), ("d", 0, 1, True)]


def test_released_reservations_are_those_of_the_job(spark):
    ledger = spark.createDataFrame([("1", 12, "h1", "u", AT), ("2", 7, "h1", "u", AT), ("1", 12, "h2", "u", AT), ("3", 12, None, "u", AT)],
                                   "component_id string, component_type int, job_history_id string, update_user string, updated_at timestamp_ntz")
    left = C.update_reservations(ledger, None, None, "h1", "u", AT, action="release").collect()
    assert sorted((r["component_id"], r["job_history_id"]) for r in left) == [("1", "h2"), ("3", None)]


def test_pruning_by_segment_keeps_filled_segments(spark):
    outputs = spark.createDataFrame([("r", "c", "p", "s", "m", g, at, 0) for g, at in (("g1", AT), ("g2", AT), (None, None))] +
                                    [("r2", "c", "p", "s", "m", "g1", AT, 0)],
                                    "run_id string, communication_id string, plan_id string, step_id string, message_id string, "
                                    "segment_id string, step_at timestamp_ntz, single_step int")
    leads = spark.createDataFrame([("c", "p", "s", "m", "g2", AT)], "communication_id string, plan_id string, step_id string, "
                                  "message_id string, segment_id string, step_at timestamp_ntz")
    empty = O.empty_outputs(outputs, leads, "r")
    kept = lambda grain: sorted((r["run_id"], r["segment_id"]) for r in O.prune_outputs(outputs, empty, "r", grain).collect())
    assert kept("segment") == [("r", "g2"), ("r2", "g1")] and kept("message") == [("r2", "g1")]
    # With an archive period the history at the run's process time fills the output without a segment.
    runs = spark.createDataFrame([("r", "c", AT, 2)], "run_id string, communication_id string, process_at timestamp_ntz, job_type int")
    out = O.prune_empty_outputs_run(outputs, leads, runs, "r", "1", "0", "30", "segment")
    assert sorted((r["run_id"], r["segment_id"]) for r in out["deleted"].collect()) == [("r", "g1")]


def test_attribute_definitions_merge_row_by_row(spark):
    current = spark.createDataFrame([("Tier", "enum", ["a", "b"], True), ("score", "number", None, False), ("old", "string", None, True),
                                     ("kind", "string", None, True), ("grade", "enum", ["x"], True)], A.DEFINITION_SCHEMA)
    wanted = spark.createDataFrame([("tier", "enum", ["a"], True), ("Score", "number", None, True), ("kind", "number", None, True),
                                    ("grade", "enum", ["x", "y"], True), ("new", "string", None, True)], A.DEFINITION_SCHEMA)
    merged, rejects = A.merge_attribute_definitions(current, wanted)
    assert sorted((r["name"], r["type"], r["allowed"], r["active"]) for r in merged.collect()) == [
        ("Tier", "enum", ["a", "b"], True), ("grade", "enum", ["x", "y"], True), ("kind", "string", None, True),
        ("new", "string", None, True), ("old", "string", None, False), ("score", "number", None, True)]
    assert sorted((r["name"], r["error"]) for r in rejects.collect()) == [("kind", "TYPE_CHANGE"), ("tier", "ENUM_VALUES_REMOVED")]
