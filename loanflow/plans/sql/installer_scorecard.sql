-- Per installer in the applications: volume, approval, flags, funding and delinquency.
WITH a AS (SELECT installer_partner_id, count(*) AS applications,
             count(*) FILTER (WHERE status = 'approved') AS appr,
             count(*) FILTER (WHERE data_quality_flags <> '{}') AS flg
           FROM va GROUP BY 1),
l AS (SELECT installer_partner_id, sum(CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END) AS funded_amount,
        count(*) AS loans, count(*) FILTER (WHERE delinquency_bucket <> 'Current') AS late
      FROM portfolio WHERE loan_id IS NOT NULL GROUP BY 1)
SELECT a.installer_partner_id, i.partner_name, i.state, i.partner_tier, a.applications,
  ((20000 * a.appr + a.applications) // (2 * a.applications)) / 10000.0 AS approval_rate,
  ((20000 * a.flg + a.applications) // (2 * a.applications)) / 10000.0 AS flagged_share,
  l.funded_amount, coalesce(l.loans, 0) AS loans,
  CASE WHEN coalesce(l.loans, 0) > 0 THEN ((20000 * l.late + l.loans) // (2 * l.loans)) / 10000.0 END AS delinquency_rate
FROM a LEFT JOIN l ON a.installer_partner_id IS NOT DISTINCT FROM l.installer_partner_id
LEFT JOIN installers i ON a.installer_partner_id = i.installer_partner_id
