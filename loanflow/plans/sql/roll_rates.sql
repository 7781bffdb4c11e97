-- Moves between delinquency buckets from one snapshot of a loan to the next.
WITH s AS (
  SELECT DISTINCT loan_id, updated_at, row_seq,
    CASE WHEN days_past_due IS NULL OR isnan(days_past_due) OR days_past_due <= 0 THEN 'Current'
         WHEN days_past_due <= 30 THEN 'Late' WHEN days_past_due <= 90 THEN 'Delinquent' ELSE 'Default' END AS b
  FROM servicing_updates WHERE loan_id IS NOT NULL AND updated_at IS NOT NULL),
p AS (SELECT lag(b) OVER (PARTITION BY loan_id ORDER BY updated_at, row_seq) AS from_bucket, b AS to_bucket FROM s),
c AS (SELECT from_bucket, to_bucket, count(*) AS transitions FROM p WHERE from_bucket IS NOT NULL GROUP BY 1, 2)
SELECT from_bucket, to_bucket, transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_bucket) AS from_share
FROM c
