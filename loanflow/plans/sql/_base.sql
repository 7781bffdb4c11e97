-- Shared steps: validated applications (va), validated updates (vl),
-- cleaned applications (ca) and the loan portfolio (portfolio) as of
-- 2025-10-01 00:00 UTC (October 2025 in Europe/Berlin).
WITH
ws AS (SELECT '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
a0 AS (
  SELECT la.*,
    regexp_replace(customer_email, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS _em,
    regexp_replace(postal_code, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS _pc,
    CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END AS _amt,
    CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END AS _score,
    CASE WHEN isnan(system_size_kwp) THEN NULL ELSE system_size_kwp END AS _size,
    CASE WHEN isnan(annual_income_eur) THEN NULL ELSE annual_income_eur END AS _inc,
    row_number() OVER (PARTITION BY application_id ORDER BY row_seq) AS _rn
  FROM loan_applications la, ws
),
va AS (
  SELECT row_seq, application_id, customer_email, installer_partner_id, installation_type, system_size_kwp,
    loan_amount_eur, loan_term_months, application_date, credit_score, annual_income_eur, postal_code, status,
    updated_at, source_file,
    '{' || concat_ws(',',
      CASE WHEN application_id IS NULL THEN '"id_missing":true' END,
      CASE WHEN _rn > 1 THEN '"id_duplicate":true' END,
      CASE WHEN _amt <= 0 THEN '"negative_loan_amount":true' END,
      CASE WHEN _score IS NULL OR _score < 300 OR _score > 850 THEN '"credit_score_out_of_range":true' END,
      CASE WHEN NOT coalesce(regexp_full_match(_pc, '[0-9]{5}'), false) THEN '"invalid_postal_code":true' END,
      CASE WHEN NOT coalesce(installation_type IN ('solar_pv', 'solar_battery', 'heat_pump'), false)
           THEN '"invalid_installation_type":true' END,
      CASE WHEN _size <= 0 THEN '"invalid_system_size":true' END,
      CASE WHEN coalesce(_em, '') IN ('', 'nan') THEN '"email_missing":true' END,
      CASE WHEN NOT coalesce(_em, '') IN ('', 'nan')
            AND NOT regexp_full_match(_em, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
           THEN '"invalid_email_format":true' END
    ) || '}' AS data_quality_flags,
    lower(_em) AS _email_norm, _score, _amt, _inc
  FROM a0
),
app_last AS (
  SELECT application_id AS _app_key, arg_max_null(_amt, row_seq) AS _original_amount
  FROM (SELECT application_id, row_seq,
               CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END AS _amt
        FROM loan_applications)
  GROUP BY application_id
),
l0 AS (
  SELECT su.*,
    CASE WHEN regexp_full_match(disbursement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(disbursement_date, '%Y-%m-%d') AS DATE) END AS _dd,
    row_number() OVER (PARTITION BY loan_id ORDER BY row_seq) AS _rn
  FROM servicing_updates su
),
vl AS (
  SELECT l0.row_seq, l0.loan_id, l0.application_id, l0._dd AS disbursement_date, l0.current_balance_eur,
    l0.days_past_due, l0.payment_status, l0.last_payment_date, l0.next_payment_due, l0.updated_at,
    l0.source_file,
    '{' || concat_ws(',',
      CASE WHEN l0._rn > 1 THEN '"duplicate_loan_id":true' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM app_last x WHERE x._app_key IS NOT DISTINCT FROM l0.application_id)
           THEN '"unlinked_application":true' END,
      CASE WHEN (CASE WHEN isnan(l0.current_balance_eur) THEN NULL ELSE l0.current_balance_eur END)
                > (SELECT x._original_amount FROM app_last x WHERE x._app_key IS NOT DISTINCT FROM l0.application_id)
           THEN '"balance_exceeds_original":true' END
    ) || '}' AS lms_quality_flags
  FROM l0
),
ca AS (
  SELECT row_seq, application_id, _email_norm AS customer_email, installer_partner_id, installation_type,
    system_size_kwp, loan_amount_eur, loan_term_months, application_date, credit_score, annual_income_eur,
    postal_code, status, updated_at, source_file, data_quality_flags,
    CASE WHEN _score IS NULL THEN 'Unknown' WHEN _score >= 750 THEN 'Excellent' WHEN _score >= 700 THEN 'Good'
         WHEN _score >= 650 THEN 'Fair' ELSE 'Poor' END AS risk_category,
    CASE WHEN _inc > 0 AND _amt IS NOT NULL THEN _amt / _inc END AS loan_to_income_ratio,
    TIMESTAMPTZ '2025-10-01 00:00:00+00' AS processed_at
  FROM va
),
latest AS (
  SELECT * FROM (
    SELECT vl.*, row_number() OVER (PARTITION BY application_id
        ORDER BY (disbursement_date IS NULL) DESC, disbursement_date DESC, row_seq DESC,
                 (lms_quality_flags LIKE '%"duplicate_loan_id":true%') DESC) AS _pick
    FROM vl) WHERE _pick = 1
),
portfolio AS (
  SELECT ca.*, latest.row_seq AS row_seq_lms, latest.loan_id, latest.disbursement_date,
    latest.current_balance_eur, latest.days_past_due, latest.payment_status, latest.last_payment_date,
    latest.next_payment_due, latest.updated_at AS updated_at_lms, latest.source_file AS source_file_lms,
    latest.lms_quality_flags,
    CASE WHEN isnan(latest.days_past_due) OR latest.days_past_due IS NULL OR latest.days_past_due <= 0 THEN 'Current'
         WHEN latest.days_past_due <= 30 THEN 'Late' WHEN latest.days_past_due <= 90 THEN 'Delinquent'
         ELSE 'Default' END AS delinquency_bucket,
    CAST((2025 - year(latest.disbursement_date)) * 12 + 10 - month(latest.disbursement_date) AS INTEGER)
      AS months_since_disbursement,
    coalesce(CASE WHEN isnan(latest.current_balance_eur) THEN NULL ELSE latest.current_balance_eur END,
             CASE WHEN isnan(ca.loan_amount_eur) THEN NULL ELSE ca.loan_amount_eur END) AS estimated_remaining_balance
  FROM ca LEFT JOIN latest ON ca.application_id IS NOT DISTINCT FROM latest.application_id
  WHERE ca.status = 'approved'
)
