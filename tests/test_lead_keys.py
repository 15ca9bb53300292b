"""Lead keys and natural leads that do not match one to one, on small rows built here."""

from __future__ import annotations

import datetime as dt

from campaignflow.jobs import audience
from campaignflow.plans.leads import NATURAL_KEY, lead_key_violations

T = dt.datetime(2024, 3, 1)
SCHEMA = ("lead_key string, communication_id string, plan_id string, household_id long, consumer_id long, person_id long, "
          "selected_at timestamp_ntz, selection_group int, step_id string, step_at timestamp_ntz, message_id string")
LEAD = dict(zip(NATURAL_KEY, ("c", "p", 1, 1, 1, T, 1, "s", T, "m")))


def violations(spark, *leads):
    rows = [(key, *{**LEAD, **changed}.values()) for key, changed in leads]
    return sorted(lead_key_violations(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)


def test_split_and_shared_keys(spark):
    assert violations(
        spark, ("one", {}), ("one", {}), ("two", {}), (None, {}),                        # three keys of one natural lead
        ("two", {"person_id": 2}), ("two", {"step_at": T + dt.timedelta(days=1)}),       # three natural leads of one key
        (None, {"person_id": 3}), ("alone", {"person_id": 4}), ("alone", {"person_id": 4})) == [
        ("key_shared", "one", 3), ("key_shared", "two", 3), ("key_shared", None, 3), ("key_split", "two", 3), ("key_split", None, 2)]


def test_null_values_split_keys_but_are_not_shared(spark):
    assert violations(
        spark, ("a", {"household_id": None}), ("a", {"consumer_id": None}), ("a", {"household_id": None}),
        ("b", {"household_id": None}), ("c", {"message_id": ""}), ("c", {"message_id": None})) == [
        ("key_split", "a", 2), ("key_split", "c", 2)]
    assert violations(spark) == []


def test_natural_leads_are_not_shuffled_column_by_column(spark, small):
    plan = audience.lead_key_violations(spark, small)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any(f"{column}#" in line for line in shuffles for column in NATURAL_KEY)
