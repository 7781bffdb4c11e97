-- Application counts by month, type and status with subtotals.
SELECT strftime(application_date, '%Y-%m') AS cohort_month, installation_type, status,
  CAST(bit_count(grouping(strftime(application_date, '%Y-%m'), installation_type, status)) AS INTEGER) AS grouping_level,
  count(*) AS applications
FROM loan_applications
GROUP BY ROLLUP (strftime(application_date, '%Y-%m'), installation_type, status)
