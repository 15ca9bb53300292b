SELECT response_type, response_at, bounce_category, link_category_id AS link_category, contact_id, output_id,
       lead_key, schema_id, collateral_id, link, TIMESTAMP '2024-07-01 00:00:00' AS process_at,
       'RN_STAGE_0001' AS run_id
FROM email_responses
WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00' AND received_at < TIMESTAMP '2024-02-01 00:00:00'
