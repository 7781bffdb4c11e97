-- Approved volume per two-digit postal area and its share of the total.
WITH ap AS (
  SELECT CASE WHEN regexp_full_match(_pc, '[0-9]{5}') THEN substr(_pc, 1, 2) END AS postal_area, _amt
  FROM a0 WHERE status = 'approved'),
tot AS (SELECT sum(_amt) AS t FROM ap)
SELECT postal_area, count(*) AS approved_rows, sum(_amt) AS approved_amount_eur,
  CASE WHEN max(tot.t) <> 0 THEN sign(sum(_amt))
    * ((20000 * CAST(abs(sum(_amt)) AS HUGEINT) + CAST(max(tot.t) AS HUGEINT)) // (2 * CAST(max(tot.t) AS HUGEINT))) / 10000.0
  END AS amount_share
FROM ap, tot GROUP BY postal_area
