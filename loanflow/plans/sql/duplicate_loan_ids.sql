-- Loan ids carried by two or more updates.
SELECT loan_id, count(*) AS update_count, count(DISTINCT application_id) AS application_count,
  min(row_seq) AS first_row_seq
FROM servicing_updates GROUP BY loan_id HAVING count(*) >= 2
