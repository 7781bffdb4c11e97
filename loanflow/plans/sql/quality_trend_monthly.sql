-- Failures per application month and rule with the month's rows and share.
WITH m AS (SELECT strftime(application_date, '%Y-%m') AS cohort_month, data_quality_flags FROM va),
f AS (SELECT cohort_month, unnest(json_keys(data_quality_flags)) AS issue_type FROM m),
t AS (SELECT cohort_month, count(*) AS month_rows FROM m GROUP BY 1)
SELECT f.cohort_month, f.issue_type, count(*) AS failure_count, max(t.month_rows) AS month_rows,
  ((20000 * count(*) + max(t.month_rows)) // (2 * max(t.month_rows))) / 10000.0 AS failure_share
FROM f JOIN t ON f.cohort_month IS NOT DISTINCT FROM t.cohort_month
GROUP BY f.cohort_month, f.issue_type
