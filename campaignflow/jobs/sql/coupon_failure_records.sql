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
wanted AS (
  SELECT DISTINCT communication_id, incentive FROM ri
  WHERE kind = 'CPY' AND incentive IS NOT NULL AND first_step
),
held AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(component_id), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(component_id) AS BIGINT) END AS incentive,
         job_history_id
  FROM coupon_reservations
  WHERE component_type = 12 AND job_history_id <> 'JH_COUPON_JOB'
),
conflicts AS (
  SELECT DISTINCT w.communication_id, w.incentive, h.job_history_id AS blocking_job_history_id,
         r.run_id AS blocking_run_id, rc.communication_id AS blocking_communication_id
  FROM wanted w
  JOIN held h ON h.incentive = w.incentive
  JOIN campaign_runs r ON r.job_history_id = h.job_history_id
  JOIN campaign_runs rc ON rc.run_id = r.run_id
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
per AS (
  SELECT communication_id, collateral_id, incentive, program, count(*) AS n_leads
  FROM demand GROUP BY ALL
),
sup AS (SELECT incentive, program, count(*) AS n_free FROM free GROUP BY ALL),
supply AS (
  SELECT per.communication_id, per.collateral_id, per.incentive, per.program,
         CAST(coalesce(sup.n_free, 0) AS BIGINT) AS n_codes, per.n_leads,
         sum(per.n_leads) OVER (PARTITION BY per.incentive, per.program) > coalesce(sup.n_free, 0) AS short
  FROM per LEFT JOIN sup ON sup.incentive = per.incentive AND sup.program = per.program
)
SELECT DISTINCT communication_id, 'RN_COUPON_RUN' AS run_id, CAST(1 AS TINYINT) AS failure_type, incentive,
       CAST(NULL AS BIGINT) AS n_codes, CAST(NULL AS BIGINT) AS n_leads,
       blocking_communication_id, blocking_run_id,
       CAST(NULL AS VARCHAR) AS step_id, CAST(NULL AS TIMESTAMP) AS step_at
FROM conflicts
UNION
SELECT DISTINCT communication_id, 'RN_COUPON_RUN', CAST(2 AS TINYINT), incentive, n_codes, n_leads,
       NULL, NULL, NULL, NULL
FROM supply
WHERE short AND communication_id NOT IN (SELECT communication_id FROM conflicts)
