WITH pairs AS (
  SELECT DISTINCT lead_key, communication_id, plan_id, household_id, consumer_id, person_id,
         selected_at, selection_group, step_id, step_at, message_id
  FROM campaign_leads
),
split AS (
  SELECT 'key_split' AS kind, lead_key, count(*) AS n FROM pairs GROUP BY lead_key HAVING count(*) > 1
),
nat AS (
  SELECT communication_id, plan_id, household_id, consumer_id, person_id, selected_at, selection_group,
         step_id, step_at, message_id, count(*) AS n
  FROM pairs GROUP BY ALL HAVING count(*) > 1
),
shared AS (
  SELECT 'key_shared' AS kind, p.lead_key, max(nat.n) AS n
  FROM pairs p JOIN nat USING (communication_id, plan_id, household_id, consumer_id, person_id, selected_at,
                               selection_group, step_id, step_at, message_id)
  GROUP BY p.lead_key
)
SELECT * FROM split UNION ALL SELECT * FROM shared
