-- Rows recorded over a day before a row delivered earlier, in both feeds.
WITH x AS (
  SELECT 'loan_applications' AS table_name, row_seq, updated_at,
    max(updated_at) OVER (ORDER BY row_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM loan_applications
  UNION ALL
  SELECT 'servicing_updates', row_seq, updated_at,
    max(updated_at) OVER (ORDER BY row_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM servicing_updates)
SELECT table_name, row_seq, updated_at,
  (epoch_us(prior_max) - epoch_us(updated_at)) / 3600000000.0 AS lateness_hours
FROM x WHERE updated_at IS NOT NULL AND prior_max IS NOT NULL
  AND (epoch_us(prior_max) - epoch_us(updated_at)) > 24 * 3600000000
