-- One update per application id: latest date, undated first, then delivery position.
SELECT row_seq, loan_id, application_id, disbursement_date, current_balance_eur, days_past_due, payment_status,
  last_payment_date, next_payment_due, updated_at, source_file
FROM (SELECT * EXCLUDE (lms_quality_flags) FROM latest)
