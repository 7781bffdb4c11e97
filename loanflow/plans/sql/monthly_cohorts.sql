-- Per application month and installation type: count, volume, mean and approval rate.
SELECT cohort_month, installation_type, total_applications, total_loan_volume,
  CASE WHEN n_amt > 0 THEN sign(total_loan_volume)
       * ((200 * CAST(abs(total_loan_volume) AS HUGEINT) + n_amt) // (2 * n_amt)) / 100.0 END AS avg_loan_size,
  ((20000 * approved + rows_n) // (2 * rows_n)) / 10000.0 AS approval_rate
FROM (
  SELECT strftime(application_date, '%Y-%m') AS cohort_month, installation_type,
    count(application_id) AS total_applications, sum(_amt) AS total_loan_volume, count(_amt) AS n_amt,
    count(*) FILTER (WHERE status = 'approved') AS approved, count(*) AS rows_n
  FROM (SELECT *, CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END AS _amt FROM loan_applications)
  GROUP BY 1, 2)
ORDER BY cohort_month DESC NULLS LAST
