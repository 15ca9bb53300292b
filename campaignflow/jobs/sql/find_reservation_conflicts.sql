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
)
SELECT * FROM conflicts
