WITH defs(k, type, allowed, active) AS (VALUES
  ('firstname', 'string', NULL::VARCHAR[], true),
  ('lastname', 'string', NULL::VARCHAR[], true),
  ('score', 'number', NULL::VARCHAR[], true),
  ('tier', 'enum', ['gold', 'silver', 'bronze'], true),
  ('region', 'string', NULL::VARCHAR[], false)),
a AS (
  SELECT contact_id, CAST(generate_subscripts(attributes, 1) AS INTEGER) AS position, unnest(attributes) AS e
  FROM contacts
),
j AS (
  SELECT a.contact_id, a.position, a.e.name AS name, a.e.value AS value, d.k, d.type, d.allowed, d.active
  FROM a LEFT JOIN defs d ON d.k = lower(a.e.name)
)
SELECT contact_id, position, name, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN k IS NULL THEN 'unknown'
            WHEN NOT coalesce(active, false) THEN 'archived'
            WHEN type = 'number' AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'not_number'
            WHEN type = 'enum' AND NOT coalesce(list_contains(allowed, value), false) THEN 'not_allowed'
       END AS issue
FROM j
WHERE issue IS NOT NULL
