-- Every servicing update with its parsed date and packed rule flags.
SELECT * FROM vl
