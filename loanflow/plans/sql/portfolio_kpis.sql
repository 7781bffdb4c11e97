-- Headline figures of the portfolio.
SELECT count(*) AS portfolio_rows, count(DISTINCT loan_id) AS loans,
  count(*) FILTER (WHERE loan_id IS NULL) AS undisbursed_rows,
  sum(estimated_remaining_balance) AS exposure_eur,
  CASE WHEN count(loan_id) > 0 THEN
    ((20000 * count(*) FILTER (WHERE delinquency_bucket <> 'Current') + count(loan_id)) // (2 * count(loan_id))) / 10000.0
  END AS not_current_share,
  count(*) FILTER (WHERE delinquency_bucket = 'Default') AS default_rows
FROM portfolio
