WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
),
lk AS (SELECT DISTINCT communication_id, lead_key FROM campaign_leads),
f AS (
  SELECT lead_key, bool_or(response_type = 'send') AS s, bool_or(response_type = 'open') AS o,
         bool_or(response_type = 'click') AS c
  FROM first WHERE lead_key IS NOT NULL GROUP BY lead_key
)
SELECT lk.communication_id, count(*) AS leads,
       count(*) FILTER (WHERE f.s) AS sent, count(*) FILTER (WHERE f.o) AS opened,
       count(*) FILTER (WHERE f.c) AS clicked
FROM lk LEFT JOIN f ON f.lead_key = lk.lead_key
GROUP BY lk.communication_id
