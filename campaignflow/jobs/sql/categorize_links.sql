WITH first AS (
  SELECT response_id, lower(trim(r.response_type)) AS response_type, response_at, received_at, message_id,
         contact_id, lead_key, collateral_id, output_id, schema_id, bounce_category, link_category_id, link
  FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS rn
        FROM email_responses) r
  WHERE rn = 1
),
links AS (SELECT link, count(*) AS n_clicks FROM first WHERE link IS NOT NULL GROUP BY link),
cats(category_id, pattern) AS (VALUES
  (1::BIGINT, 'utm_campaign='), (2, '^https://'), (3, '^http://'), (4, 'example\.com'),
  (5, '/[0-9]+\?'), (6, 'unsubscribe'))
SELECT l.link, c.category_id, l.n_clicks
FROM links l JOIN cats c ON regexp_matches(l.link, c.pattern)
