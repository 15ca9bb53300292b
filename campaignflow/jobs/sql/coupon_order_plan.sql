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
        FROM ri WHERE kind = 'CPY' AND incentive IS NOT NULL) u
    ON u.communication_id = l.communication_id AND u.collateral_id = l.collateral_id AND u.step_id = l.step_id
  GROUP BY ALL
),
free AS (
  SELECT incentive, program, code, code_source, min(legal_entity) AS legal_entity
  FROM coupon_codes WHERE upper(trim(status)) = 'UN'
  GROUP BY incentive, program, code, code_source
),
daily AS (
  SELECT incentive, program, CAST(step_at AS DATE) AS day, count(*) AS n FROM demand GROUP BY ALL
),
sup AS (SELECT incentive, program, count(*) AS n_free FROM free GROUP BY ALL),
run AS (
  SELECT d.incentive, d.program, d.day, d.n, coalesce(sup.n_free, 0) AS n_free,
         sum(d.n) OVER (PARTITION BY d.incentive, d.program ORDER BY d.day) AS needed
  FROM daily d LEFT JOIN sup ON sup.incentive = d.incentive AND sup.program = d.program
)
SELECT incentive, program, n_free, CAST(sum(n) AS BIGINT) AS n_needed,
       CAST(greatest(sum(n) - n_free, 0) AS BIGINT) AS n_missing,
       min(CASE WHEN needed > n_free THEN day END) AS short_on
FROM run GROUP BY incentive, program, n_free
