-- Portfolio loans with a score under 680 and a loan-to-income ratio above 0.35.
SELECT application_id, customer_email, credit_score, loan_to_income_ratio, risk_category, loan_amount_eur
FROM portfolio
WHERE NOT isnan(credit_score) AND credit_score < 680 AND loan_to_income_ratio > 0.35
ORDER BY loan_to_income_ratio DESC
