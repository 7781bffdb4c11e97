-- Approved ids without updates, updates for unapproved or unknown ids.
WITH a AS (SELECT application_id, arg_max_null(status = 'approved', row_seq) AS ok
           FROM loan_applications WHERE application_id IS NOT NULL GROUP BY 1),
u AS (SELECT application_id, count(*) AS n FROM servicing_updates WHERE application_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.application_id, u.application_id) AS application_id,
  CASE WHEN a.application_id IS NULL THEN 'update_without_application'
       WHEN u.application_id IS NULL THEN 'approved_without_update'
       ELSE 'update_for_unapproved' END AS issue,
  coalesce(u.n, 0) AS update_count
FROM a FULL OUTER JOIN u ON a.application_id = u.application_id
WHERE a.application_id IS NULL OR (u.application_id IS NULL AND coalesce(a.ok, false))
   OR (u.application_id IS NOT NULL AND NOT coalesce(a.ok, false))
