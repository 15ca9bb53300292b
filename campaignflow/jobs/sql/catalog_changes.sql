WITH f AS (SELECT DISTINCT * FROM prepared_messages),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY environment, id, fetched_at
                                 ORDER BY updated DESC, name DESC, subject DESC) AS rn
    FROM f) WHERE rn = 1
),
seq AS (
  SELECT environment, id, fetched_at, name, subject, is_archived,
         lag(name) OVER w AS old_name, lag(subject) OVER w AS old_subject,
         lag(is_archived) OVER w AS old_is_archived, row_number() OVER w AS n
  FROM counted
  WINDOW w AS (PARTITION BY environment, id ORDER BY fetched_at)
)
SELECT environment, id, fetched_at AS changed_at, old_name, name AS new_name, old_subject,
       subject AS new_subject, old_is_archived, is_archived AS new_is_archived
FROM seq
WHERE n > 1 AND (name IS DISTINCT FROM old_name OR subject IS DISTINCT FROM old_subject
                 OR is_archived IS DISTINCT FROM old_is_archived)
