-- Updates whose balance exceeds the amount of the application's last delivered row.
SELECT su.row_seq, su.loan_id, su.application_id, su.current_balance_eur,
  x._original_amount AS original_amount_eur, su.current_balance_eur - x._original_amount AS excess_eur
FROM servicing_updates su JOIN app_last x ON x._app_key IS NOT DISTINCT FROM su.application_id
WHERE NOT isnan(su.current_balance_eur) AND su.current_balance_eur > x._original_amount
