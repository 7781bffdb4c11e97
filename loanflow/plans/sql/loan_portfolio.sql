-- Approved applications joined to their latest servicing update.
SELECT * FROM portfolio
