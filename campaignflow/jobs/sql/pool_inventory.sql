WITH keyed AS (
  SELECT incentive, program, code, code_source, max(upper(trim(status))) AS s
  FROM coupon_codes GROUP BY ALL
),
known AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(key1), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(key1) AS BIGINT) END AS incentive
  FROM incentive_elements WHERE element_id = 94
)
SELECT k.incentive, k.program,
       count(*) FILTER (WHERE s = 'UN') AS n_free,
       count(*) FILTER (WHERE s = 'AS') AS n_assigned,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('UN', 'AS')) AS n_other,
       bool_or(kn.incentive IS NOT NULL) AS known
FROM keyed k LEFT JOIN known kn ON kn.incentive = k.incentive
GROUP BY k.incentive, k.program
