-- Per month, the ten installers with the largest approved amount, ties included.
SELECT * FROM (
  SELECT cohort_month, installer_partner_id, approved_amount_eur,
    CAST(rank() OVER (PARTITION BY cohort_month ORDER BY approved_amount_eur DESC NULLS LAST) AS INTEGER) AS rank_in_month
  FROM (SELECT strftime(application_date, '%Y-%m') AS cohort_month, installer_partner_id,
          sum(CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END) AS approved_amount_eur
        FROM loan_applications
        WHERE status = 'approved' AND application_date IS NOT NULL AND installer_partner_id IS NOT NULL
        GROUP BY 1, 2))
WHERE rank_in_month <= 10
