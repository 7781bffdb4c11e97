-- Monthly failure rates of partners against the limits in force.
WITH m AS (
  SELECT installer_partner_id, date_trunc('month', application_date) AS month, count(*) AS month_rows,
    list(data_quality_flags) AS flags
  FROM va WHERE application_date IS NOT NULL AND installer_partner_id IS NOT NULL GROUP BY ALL),
t AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY installer_partner_id, issue_type ORDER BY valid_from) AS valid_to
  FROM partner_quality_terms
  WHERE issue_type IN ('id_missing', 'id_duplicate', 'negative_loan_amount', 'credit_score_out_of_range',
    'invalid_postal_code', 'invalid_installation_type', 'invalid_system_size', 'email_missing', 'invalid_email_format')),
c AS (
  SELECT m.installer_partner_id, strftime(month, '%Y-%m') AS cohort_month, issue_type,
    len(list_filter(flags, lambda f: contains(f, '"' || issue_type || '"'))) AS failure_count, month_rows, max_failure_rate
  FROM m JOIN t ON m.installer_partner_id = t.installer_partner_id AND valid_from <= month
    AND (valid_to IS NULL OR valid_to > month))
SELECT installer_partner_id, cohort_month, issue_type, failure_count, month_rows,
  (failure_count * 20000 + month_rows) // (2 * month_rows) / 10000 AS failure_rate, max_failure_rate,
  failure_count / month_rows > max_failure_rate AS breached
FROM c
