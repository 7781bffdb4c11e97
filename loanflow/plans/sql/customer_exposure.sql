-- Per customer e-mail: rows, distinct loans, exposure and worst bucket.
SELECT customer_email, count(*) AS portfolio_rows, count(DISTINCT loan_id) AS loans,
  sum(estimated_remaining_balance) AS exposure_eur,
  ['Current', 'Late', 'Delinquent', 'Default'][1 + max(CASE delinquency_bucket WHEN 'Current' THEN 0
     WHEN 'Late' THEN 1 WHEN 'Delinquent' THEN 2 ELSE 3 END)] AS worst_bucket
FROM portfolio WHERE customer_email IS NOT NULL AND customer_email NOT IN ('', 'nan')
GROUP BY customer_email
