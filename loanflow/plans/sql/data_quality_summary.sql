-- Failures per rule, rules that never fail left out.
SELECT issue_type, count(*) AS failure_count
FROM (SELECT unnest(json_keys(data_quality_flags)) AS issue_type FROM va)
GROUP BY issue_type ORDER BY failure_count DESC, issue_type
