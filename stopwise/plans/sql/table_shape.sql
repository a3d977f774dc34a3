SELECT 'rows' AS subject, count(*) AS n FROM survey_stops
UNION ALL SELECT 'columns', count(*) FROM (DESCRIBE survey_stops)
UNION ALL SELECT IF(column_type = 'VARCHAR', 'non_numeric', 'numeric'), count(*)
FROM (DESCRIBE survey_stops) GROUP BY 1
