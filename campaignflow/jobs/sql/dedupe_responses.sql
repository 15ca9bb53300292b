WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
)
SELECT * FROM first WHERE response_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
