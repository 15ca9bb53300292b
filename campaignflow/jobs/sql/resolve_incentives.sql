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
)
SELECT * FROM ri
