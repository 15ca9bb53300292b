SELECT run_id, CASE WHEN bool_or(job_type = 2) THEN 'group' ELSE 'ad_hoc' END AS kind,
       CASE WHEN bool_or(job_type = 2) THEN true ELSE false END AS enabled,
       false AS by_history
FROM campaign_runs GROUP BY run_id
