-- Per risk category: applications, approved ones, approval rate and volume.
SELECT risk_category, count(*) AS applications, count(*) FILTER (WHERE status = 'approved') AS approved,
  ((20000 * count(*) FILTER (WHERE status = 'approved') + count(*)) // (2 * count(*))) / 10000.0 AS approval_rate,
  sum(CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END) AS total_loan_volume
FROM ca GROUP BY risk_category
