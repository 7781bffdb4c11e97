-- Loans and balances per months since disbursement.
SELECT months_since_disbursement, count(*) AS loans, sum(estimated_remaining_balance) AS balance_eur
FROM portfolio GROUP BY months_since_disbursement
