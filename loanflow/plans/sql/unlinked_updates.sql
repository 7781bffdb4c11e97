-- Updates whose application id matches no application row.
SELECT su.row_seq, su.loan_id, su.application_id
FROM servicing_updates su
WHERE NOT EXISTS (SELECT 1 FROM loan_applications la WHERE la.application_id IS NOT DISTINCT FROM su.application_id)
