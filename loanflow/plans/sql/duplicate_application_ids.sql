-- Application ids on two or more rows.
SELECT application_id, count(*) AS row_count, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
  count(DISTINCT status) AS status_count
FROM loan_applications GROUP BY application_id HAVING count(*) >= 2
