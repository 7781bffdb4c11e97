-- Validated applications enriched with e-mail, risk, ratio and processing time.
SELECT * FROM ca
