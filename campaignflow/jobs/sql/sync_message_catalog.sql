WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY environment, id
                                 ORDER BY fetched_at DESC, updated DESC, name DESC, subject DESC,
                                          author_id DESC, author_name DESC, created DESC, external_id DESC,
                                          group_category_id DESC, group_category_name DESC, group_id DESC,
                                          group_name DESC, is_archived DESC, is_system DESC, category_id DESC) AS rn
    FROM prepared_messages) WHERE rn = 1
),
catalog AS (
  SELECT environment, id, TIMESTAMP '2024-07-01 00:00:00' AS synced_at, author_id,
         regexp_replace(author_name, '[\x{10000}-\x{10FFFF}\x{FFFD}]', '', 'g') AS author_name,
         created,
         CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?')
              THEN TRY_CAST(created AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
         updated,
         CASE WHEN regexp_full_match(updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?')
              THEN TRY_CAST(updated AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
         external_id, group_category_id,
         regexp_replace(group_category_name, '[\x{10000}-\x{10FFFF}\x{FFFD}]', '', 'g') AS group_category_name,
         group_id, regexp_replace(group_name, '[\x{10000}-\x{10FFFF}\x{FFFD}]', '', 'g') AS group_name,
         category_id,
         CAST(CASE lower(trim(is_archived)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS SMALLINT) AS is_archived,
         CAST(CASE lower(trim(is_system)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS SMALLINT) AS is_system,
         regexp_replace(name, '[\x{10000}-\x{10FFFF}\x{FFFD}]', '', 'g') AS name,
         regexp_replace(subject, '[\x{10000}-\x{10FFFF}\x{FFFD}]', '', 'g') AS subject
  FROM latest
)
SELECT * FROM catalog
