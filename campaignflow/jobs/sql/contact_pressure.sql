WITH contact AS (
  SELECT person_id, lead_key, min(step_at) AS first_at FROM campaign_leads GROUP BY ALL
),
period AS (
  SELECT a.person_id, a.first_at, count(DISTINCT b.lead_key) AS n
  FROM contact a
  JOIN contact b ON b.person_id = a.person_id AND b.first_at >= a.first_at AND b.first_at < a.first_at + INTERVAL 168 HOUR
  GROUP BY ALL
),
peak AS (
  SELECT * FROM period QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n DESC, first_at) = 1
)
SELECT p.person_id, (SELECT count(*) FROM contact c WHERE c.person_id = p.person_id) AS n_contacts,
       p.n AS peak, p.first_at AS peak_from, count(DISTINCT l.communication_id) AS n_communications, p.n > 3 AS over_limit
FROM peak p
JOIN contact c ON c.person_id = p.person_id AND c.first_at >= p.first_at AND c.first_at < p.first_at + INTERVAL 168 HOUR
JOIN campaign_leads l ON l.person_id = c.person_id AND l.lead_key = c.lead_key
GROUP BY ALL
