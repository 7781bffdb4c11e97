-- Balance movements per loan and month.
SELECT loan_id, application_id, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m') AS balance_month,
  arg_min_null(before, (updated_at, row_seq)) AS opening_balance_eur,
  sum(greatest(coalesce(before - balance, 0), 0)) AS payments_eur,
  sum(greatest(coalesce(balance - before, 0), 0)) AS arrears_build_up_eur,
  arg_max(balance, (updated_at, row_seq)) AS closing_balance_eur
FROM (SELECT *, lag(balance) OVER (PARTITION BY loan_id, application_id ORDER BY updated_at, row_seq) AS before
      FROM (SELECT DISTINCT loan_id, application_id, updated_at::TIMESTAMPTZ AS updated_at, row_seq,
                   current_balance_eur AS balance
            FROM servicing_updates
            WHERE loan_id IS NOT NULL AND updated_at IS NOT NULL AND NOT isnan(current_balance_eur)))
GROUP BY ALL
