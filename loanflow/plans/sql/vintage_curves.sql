-- Share of snapshots over 30 days past due per disbursement month and months on book.
SELECT strftime(_dd, '%Y-%m') AS disbursement_cohort,
  CAST((year(timezone('UTC', updated_at)) - year(_dd)) * 12 + month(timezone('UTC', updated_at)) - month(_dd) AS INTEGER)
    AS months_on_book,
  count(*) AS snapshots, count(DISTINCT loan_id) AS loans,
  ((20000 * count(*) FILTER (WHERE days_past_due > 30 AND NOT isnan(days_past_due)) + count(*)) // (2 * count(*))) / 10000.0
    AS rate_30_plus
FROM l0 WHERE _dd IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2
