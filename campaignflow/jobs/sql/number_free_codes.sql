WITH free AS (
  SELECT incentive, program, code, code_source, min(legal_entity) AS legal_entity
  FROM coupon_codes WHERE upper(trim(status)) = 'UN'
  GROUP BY incentive, program, code, code_source
)
SELECT incentive, program, code, code_source, legal_entity,
       row_number() OVER (PARTITION BY incentive, program ORDER BY code, code_source) AS number
FROM free
