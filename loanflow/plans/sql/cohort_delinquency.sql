-- Per disbursement month: loans and the shares over 30, 60 and 90 days past due.
SELECT strftime(disbursement_date, '%Y-%m') AS disbursement_cohort, count(loan_id) AS cohort_size,
  ((20000 * count(*) FILTER (WHERE days_past_due > 30 AND NOT isnan(days_past_due)) + count(*)) // (2 * count(*))) / 10000.0 AS rate_30_plus,
  ((20000 * count(*) FILTER (WHERE days_past_due > 60 AND NOT isnan(days_past_due)) + count(*)) // (2 * count(*))) / 10000.0 AS rate_60_plus,
  ((20000 * count(*) FILTER (WHERE days_past_due > 90 AND NOT isnan(days_past_due)) + count(*)) // (2 * count(*))) / 10000.0 AS rate_90_plus
FROM portfolio WHERE disbursement_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
