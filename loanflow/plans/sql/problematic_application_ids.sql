-- Distinct ids of flagged application rows.
SELECT DISTINCT application_id FROM va WHERE data_quality_flags <> '{}'
