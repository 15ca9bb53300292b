WITH planned AS (
  SELECT DISTINCT communication_id, plan_id, step_id, message_id, segment_id, step_at, single_step
  FROM planned_outputs WHERE run_id = (SELECT run_id FROM planned_outputs GROUP BY run_id ORDER BY count(*) DESC, run_id ASC LIMIT 1)
),
empty AS (
  SELECT * FROM planned p
  WHERE NOT EXISTS (
    SELECT 1 FROM campaign_leads l
    WHERE l.communication_id = p.communication_id AND l.plan_id = p.plan_id AND l.step_id = p.step_id
      AND l.message_id = p.message_id AND l.segment_id = p.segment_id AND l.step_at = p.step_at)
)
SELECT * FROM empty
