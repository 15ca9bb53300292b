WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
),
m AS (SELECT * FROM first WHERE message_id = 1),
sends AS (SELECT DISTINCT contact_id, response_at AS send_at FROM m WHERE response_type = 'send'),
spans AS (
  SELECT contact_id, send_at,
         lead(send_at) OVER (PARTITION BY contact_id ORDER BY send_at) AS next_at
  FROM sends
),
outcome AS (
  SELECT s.contact_id, s.send_at,
         bool_or(e.response_type = 'bounce') AS b, bool_or(e.response_type = 'open') AS o,
         bool_or(e.response_type = 'click') AS c
  FROM spans s
  LEFT JOIN m e ON e.contact_id = s.contact_id AND e.response_at >= s.send_at
              AND (s.next_at IS NULL OR e.response_at < s.next_at)
              AND e.response_type IN ('bounce', 'open', 'click')
  GROUP BY s.contact_id, s.send_at
)
SELECT contact_id, send_at, CASE WHEN coalesce(b, false) THEN 'bounced' ELSE 'sent' END AS status,
       coalesce(b, false) AS bounced, coalesce(o, false) AS opened, coalesce(c, false) AS clicked
FROM outcome
WHERE CAST(send_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
