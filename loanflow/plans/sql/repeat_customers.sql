-- Customers with two or more distinct application ids.
SELECT _email_norm AS customer_email, count(DISTINCT application_id) AS applications,
  count(DISTINCT CASE WHEN status = 'approved' THEN application_id END) AS approved_applications,
  min(application_date) AS first_application_date, max(application_date) AS last_application_date
FROM va WHERE _email_norm IS NOT NULL AND _email_norm NOT IN ('', 'nan')
GROUP BY _email_norm HAVING count(DISTINCT application_id) >= 2
