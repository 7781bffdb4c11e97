-- One row per application row and failed rule.
SELECT row_seq, application_id, issue_type
FROM (SELECT row_seq, application_id, unnest(json_keys(data_quality_flags)) AS issue_type FROM va)
