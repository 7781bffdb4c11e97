-- Loans and balance per risk category and delinquency bucket.
SELECT risk_category, delinquency_bucket, count(*) AS loans, sum(estimated_remaining_balance) AS balance_eur
FROM portfolio GROUP BY 1, 2
