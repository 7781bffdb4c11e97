-- Failures per installer partner and rule with the installer's rows and rate.
WITH f AS (SELECT installer_partner_id, unnest(json_keys(data_quality_flags)) AS issue_type FROM va),
t AS (SELECT installer_partner_id, count(*) AS installer_rows FROM va GROUP BY 1)
SELECT f.installer_partner_id, f.issue_type, count(*) AS failure_count, max(t.installer_rows) AS installer_rows,
  ((20000 * count(*) + max(t.installer_rows)) // (2 * max(t.installer_rows))) / 10000.0 AS failure_rate
FROM f JOIN t ON f.installer_partner_id IS NOT DISTINCT FROM t.installer_partner_id
GROUP BY f.installer_partner_id, f.issue_type
