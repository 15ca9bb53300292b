WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
),
stops AS (
  SELECT contact_id, bool_or(response_type = 'unsubscribe') AS u, min(response_at) AS since
  FROM first
  WHERE response_type = 'unsubscribe' OR (response_type = 'bounce' AND lower(trim(bounce_category)) = 'hard')
  GROUP BY contact_id
)
SELECT s.contact_id, CASE WHEN u THEN 'unsubscribe' ELSE 'hard_bounce' END AS reason, s.since,
       lower(trim(c.email)) AS email
FROM stops s LEFT JOIN contacts c ON c.contact_id = s.contact_id
