-- Per installer's federal state: disbursed loans, exposure and share not Current.
SELECT i.state, count(*) AS loans, sum(p.estimated_remaining_balance) AS exposure_eur,
  ((20000 * count(*) FILTER (WHERE p.delinquency_bucket <> 'Current') + count(*)) // (2 * count(*))) / 10000.0
    AS not_current_share
FROM portfolio p LEFT JOIN installers i ON p.installer_partner_id = i.installer_partner_id
WHERE p.loan_id IS NOT NULL GROUP BY i.state
