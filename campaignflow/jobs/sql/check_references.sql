WITH used AS (
  SELECT 'campaign_packages.collateral_id' AS source, 'collaterals.collateral_id' AS target, CAST(collateral_id AS VARCHAR) AS value,
         collateral_id IN (SELECT collateral_id FROM collaterals WHERE collateral_id IS NOT NULL) AS held FROM campaign_packages
  UNION ALL
  SELECT 'campaign_leads.collateral_id' AS source, 'collaterals.collateral_id' AS target, CAST(collateral_id AS VARCHAR) AS value,
         collateral_id IN (SELECT collateral_id FROM collaterals WHERE collateral_id IS NOT NULL) AS held FROM campaign_leads
  UNION ALL
  SELECT 'email_responses.collateral_id' AS source, 'collaterals.collateral_id' AS target, CAST(collateral_id AS VARCHAR) AS value,
         collateral_id IN (SELECT collateral_id FROM collaterals WHERE collateral_id IS NOT NULL) AS held FROM email_responses
  UNION ALL
  SELECT 'collaterals.incentive_ref' AS source, 'incentive_elements.incentive_ref' AS target, CAST(incentive_ref AS VARCHAR) AS value,
         incentive_ref IN (SELECT incentive_ref FROM incentive_elements WHERE incentive_ref IS NOT NULL) AS held FROM collaterals
  UNION ALL
  SELECT 'email_responses.message_id' AS source, 'prepared_messages.id' AS target, CAST(message_id AS VARCHAR) AS value,
         message_id IN (SELECT id FROM prepared_messages WHERE id IS NOT NULL) AS held FROM email_responses
  UNION ALL
  SELECT 'campaign_leads.communication_id' AS source, 'campaign_packages.communication_id' AS target, CAST(communication_id AS VARCHAR) AS value,
         communication_id IN (SELECT communication_id FROM campaign_packages WHERE communication_id IS NOT NULL) AS held FROM campaign_leads
  UNION ALL
  SELECT 'coupon_reservations.job_history_id' AS source, 'campaign_runs.job_history_id' AS target, CAST(job_history_id AS VARCHAR) AS value,
         job_history_id IN (SELECT job_history_id FROM campaign_runs WHERE job_history_id IS NOT NULL) AS held FROM coupon_reservations
  UNION ALL
  SELECT 'email_responses.contact_id' AS source, 'contacts.contact_id' AS target, CAST(contact_id AS VARCHAR) AS value,
         contact_id IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL) AS held FROM email_responses
  UNION ALL
  SELECT 'email_responses.lead_key' AS source, 'campaign_leads.lead_key' AS target, CAST(lead_key AS VARCHAR) AS value,
         lead_key IN (SELECT lead_key FROM campaign_leads WHERE lead_key IS NOT NULL) AS held FROM email_responses
)
SELECT source, target, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT held) AS n_orphans,
       count(DISTINCT value) FILTER (WHERE NOT held) AS n_values
FROM used GROUP BY ALL
