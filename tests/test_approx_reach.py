"""Approximate reach against exact distinct counts from DuckDB: every
estimate lies within 5% of the exact count, or within 1 under 20 contacts,
and cells are exactly the (message, day) pairs with an open or a click."""

from __future__ import annotations

import os

import pytest

from campaignflow.jobs import responses
from campaignflow.plans import responses as plans
from tests.oracle import duckdb_for

EXACT = """
WITH first AS (
  SELECT response_id, arg_min(lower(trim(response_type)), (received_at, response_at, message_id, contact_id)) AS t,
         arg_min(message_id, (received_at, response_at, message_id, contact_id)) AS message_id,
         arg_min(contact_id, (received_at, response_at, message_id, contact_id)) AS contact_id,
         arg_min(response_at, (received_at, response_at, message_id, contact_id)) AS response_at
  FROM email_responses GROUP BY response_id)
SELECT message_id, CAST(response_at AS DATE) AS day,
       count(DISTINCT contact_id) FILTER (WHERE t = 'open') AS openers,
       count(DISTINCT contact_id) FILTER (WHERE t = 'click') AS clickers
FROM first WHERE t IN ('open', 'click') GROUP BY ALL
"""


def _within(estimate: int, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_estimates_within_the_stated_error(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_for(d).execute(EXACT).fetchall()}
    got = {(r["message_id"], r["day"]): (r["openers"], r["clickers"])
           for r in responses.approx_message_reach(spark, d).collect()}
    assert got.keys() == exact.keys()
    bad = [(k, got[k], exact[k]) for k in exact
           if not (_within(got[k][0], exact[k][0]) and _within(got[k][1], exact[k][1]))]
    assert not bad, bad[:5]


def test_sketches_of_many_cells_stay_small(spark):
    """Cells of a few contacts take no buffer of full size each, and large ones keep the stated error."""
    rows = spark.range(60_000).selectExpr(
        "id as response_id", "' Open' as response_type", "timestamp_ntz'2024-01-01 10:00:00' as response_at",
        "if(id < 30000, 0, id) as message_id", "id as contact_id")
    reach = plans.approx_message_reach(rows)
    assert "approx_count_distinct" not in reach._jdf.queryExecution().optimizedPlan().toString()
    got = {r["message_id"]: (r["openers"], r["clickers"]) for r in reach.collect()}
    assert len(got) == 30_001 and _within(got.pop(0)[0], 30_000) and set(got.values()) == {(1, 0)}
