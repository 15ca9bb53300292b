SELECT incentive, program, code, code_source, count(*) AS n_rows,
       count(DISTINCT (incentive, program, code, code_source, legal_entity, status, loaded_at)) AS n_distinct,
       bool_or(status IS NULL) AS null_status
FROM coupon_codes
GROUP BY incentive, program, code, code_source
HAVING count(*) > 1 OR bool_or(status IS NULL)
