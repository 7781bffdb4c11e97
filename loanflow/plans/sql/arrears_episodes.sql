-- Runs of snapshots in arrears: a run ends where the count of current snapshots goes up.
WITH s AS (
  SELECT DISTINCT loan_id, application_id, updated_at, row_seq, days_past_due,
    coalesce(days_past_due > 0 AND NOT isnan(days_past_due), false) AS late
  FROM servicing_updates WHERE loan_id IS NOT NULL AND updated_at IS NOT NULL),
n AS (
  SELECT *, count(*) FILTER (NOT late) OVER (PARTITION BY loan_id, application_id ORDER BY updated_at, row_seq) AS island
  FROM s),
cures AS (SELECT loan_id, application_id, island, updated_at FROM n WHERE NOT late),
runs AS (
  SELECT loan_id, application_id, island, min(updated_at) AS started_at, max(updated_at) AS last_seen_at,
    count(*) AS snapshots, max(days_past_due) AS peak_days_past_due
  FROM n WHERE late GROUP BY ALL)
SELECT r.loan_id, r.application_id,
  CAST(row_number() OVER (PARTITION BY r.loan_id, r.application_id ORDER BY r.island) AS INTEGER) AS episode_no,
  r.started_at, r.last_seen_at, r.snapshots, r.peak_days_past_due,
  CASE WHEN peak_days_past_due <= 30 THEN 'Late' WHEN peak_days_past_due <= 90 THEN 'Delinquent' ELSE 'Default' END
    AS worst_bucket,
  c.updated_at AS cured_at
FROM runs r LEFT JOIN cures c ON c.loan_id = r.loan_id AND c.application_id IS NOT DISTINCT FROM r.application_id
  AND c.island = r.island + 1
