-- Quality per delivered export file.
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE data_quality_flags <> '{}') AS flagged_rows,
  count(DISTINCT CASE WHEN data_quality_flags <> '{}' THEN coalesce(application_id, chr(0) || 'null') END) AS problematic_ids,
  ((20000 * (count(*) - count(DISTINCT CASE WHEN data_quality_flags <> '{}' THEN coalesce(application_id, chr(0) || 'null') END))
    + count(*)) // (2 * count(*))) / 100.0 AS health_percentage
FROM va GROUP BY source_file
