WITH ids AS (
  SELECT 'email' AS id_type, lower(trim(email)) AS value, contact_id FROM contacts
  UNION ALL SELECT 'mobile', trim(mobile), contact_id FROM contacts
  UNION ALL SELECT 'app_alias', trim(app_alias), contact_id FROM contacts
  UNION ALL SELECT 'external_id', trim(external_id), contact_id FROM contacts
)
SELECT id_type, value, list_sort(list(DISTINCT contact_id)) AS contact_ids, count(DISTINCT contact_id) > 1 AS ambiguous
FROM ids WHERE value IS NOT NULL AND value <> ''
GROUP BY id_type, value
