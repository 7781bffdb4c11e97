-- Every application row with its packed rule flags.
SELECT row_seq, application_id, customer_email, installer_partner_id, installation_type, system_size_kwp,
  loan_amount_eur, loan_term_months, application_date, credit_score, annual_income_eur, postal_code, status,
  updated_at, source_file, data_quality_flags
FROM va
