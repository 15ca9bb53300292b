WITH el AS (
  SELECT incentive_ref,
         CASE WHEN regexp_full_match(trim(key1), '[+-]?[0-9]+') THEN TRY_CAST(trim(key1) AS BIGINT) END AS incentive,
         CASE WHEN regexp_full_match(trim(key4), '[+-]?[0-9]+') THEN TRY_CAST(trim(key4) AS INTEGER) END AS program,
         upper(trim(key2)) AS kind
  FROM incentive_elements
  WHERE element_id = 94 AND upper(trim(key3)) = 'I'
),
ri AS (
  SELECT DISTINCT p.communication_id, p.plan_id, p.collateral_id, p.step_id,
         el.incentive, el.program, el.kind, (p.first_step = 1) AS first_step
  FROM campaign_packages p
  JOIN collaterals c ON c.collateral_id = p.collateral_id
  JOIN el ON el.incentive_ref = c.incentive_ref
),
demand AS (
  SELECT l.lead_key, l.communication_id, l.collateral_id, l.step_id, u.incentive, u.program,
         min(l.person_id) AS person_id, min(l.step_at) AS step_at
  FROM campaign_leads l
  JOIN (SELECT DISTINCT communication_id, collateral_id, step_id, incentive, program
        FROM ri WHERE kind = 'CPY' AND incentive IS NOT NULL AND first_step) u
    ON u.communication_id = l.communication_id AND u.collateral_id = l.collateral_id AND u.step_id = l.step_id
  GROUP BY ALL
),
free AS (
  SELECT incentive, program, code, code_source, min(legal_entity) AS legal_entity
  FROM coupon_codes WHERE upper(trim(status)) = 'UN'
  GROUP BY incentive, program, code, code_source
),
nd AS (
  SELECT *, row_number() OVER (PARTITION BY communication_id, collateral_id, step_id, incentive, program
                               ORDER BY lead_key) AS k
  FROM demand
),
nc AS (
  SELECT *, row_number() OVER (PARTITION BY incentive, program ORDER BY code, code_source) AS k FROM free
),
p AS (
  SELECT nd.lead_key, nd.communication_id, nd.collateral_id, nd.step_id, nd.incentive, nd.program,
         nc.code, nc.code_source
  FROM nd JOIN nc ON nc.incentive = nd.incentive AND nc.program = nd.program AND nc.k = nd.k
)
SELECT *, count(*) OVER (PARTITION BY incentive, program, code, code_source) > 1 AS reused FROM p
