-- Updates whose disbursement date text is present but not a strict ISO calendar date.
SELECT row_seq, loan_id, application_id, disbursement_date FROM l0
WHERE disbursement_date IS NOT NULL AND _dd IS NULL
