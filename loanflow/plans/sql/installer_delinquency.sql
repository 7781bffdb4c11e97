-- Per installer: disbursed loans and the share not Current.
SELECT installer_partner_id, count(*) AS total_loans,
  ((20000 * count(*) FILTER (WHERE delinquency_bucket <> 'Current') + count(*)) // (2 * count(*))) / 10000.0
    AS delinquency_rate
FROM portfolio WHERE loan_id IS NOT NULL GROUP BY installer_partner_id ORDER BY delinquency_rate DESC
