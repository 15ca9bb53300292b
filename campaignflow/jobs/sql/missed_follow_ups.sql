WITH waiting AS (
  SELECT r.run_id, h.person_id, h.communication_id, h.selected_at, h.step_id, h.step_at, r.process_at, min(h.lead_key) AS lead_key
  FROM follow_up_runs r
  JOIN lead_history h ON h.communication_id = r.communication_id AND h.message_id = r.message_id
  WHERE h.status = 0 AND h.step_at < r.process_at
  GROUP BY ALL
)
SELECT run_id, person_id, communication_id, selected_at, step_id, step_at, process_at,
       (SELECT min(m.status_at) FROM lead_history m
        WHERE m.status NOT IN (0, 1) AND m.person_id = w.person_id AND m.communication_id = w.communication_id
          AND m.selected_at = w.selected_at AND m.step_id = w.step_id AND m.step_at = w.step_at) AS moved_at,
       lead_key
FROM waiting w
WHERE moved_at IS NULL OR moved_at > process_at
