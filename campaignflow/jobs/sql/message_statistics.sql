WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
)
SELECT message_id,
       count(*) FILTER (WHERE response_type = 'send') AS sent,
       count(*) FILTER (WHERE response_type = 'bounce') AS bounced,
       count(*) FILTER (WHERE response_type = 'open') AS opens,
       count(DISTINCT contact_id) FILTER (WHERE response_type = 'open') AS openers,
       count(*) FILTER (WHERE response_type = 'click') AS clicks,
       count(DISTINCT contact_id) FILTER (WHERE response_type = 'click') AS clickers,
       count(*) FILTER (WHERE response_type = 'unsubscribe') AS unsubscribed,
       min(response_at) AS first_at, max(response_at) AS last_at
FROM first GROUP BY message_id
