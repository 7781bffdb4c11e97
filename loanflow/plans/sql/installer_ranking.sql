-- Installers ranked by funded amount within each installation type.
SELECT installer_partner_id, installation_type, total_funded_amount,
  CAST(rank() OVER (PARTITION BY installation_type ORDER BY total_funded_amount DESC NULLS LAST) AS INTEGER)
    AS installer_rank_by_type
FROM (SELECT installer_partner_id, installation_type,
        sum(CASE WHEN isnan(loan_amount_eur) THEN NULL ELSE loan_amount_eur END) AS total_funded_amount
      FROM portfolio WHERE status = 'approved' AND loan_id IS NOT NULL GROUP BY 1, 2)
