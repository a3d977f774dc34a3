WITH stops AS (
    SELECT 'train' AS source, * FROM model_stops WHERE stop_mainmode IS NOT NULL
    UNION ALL SELECT 'holdout', * FROM holdout_stops
), cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT source AS wave,
                stopid AS stop,
                stop_mainmode AS label,
                {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM stops
        ) ON COLUMNS(* EXCLUDE (wave, stop, label)) INTO NAME column_name VALUE cell
    )
), columns AS (
    SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE model_stops)
), features AS (
    SELECT wave AS source, stop AS stopid, label, column_no, column_name, is_number, x,
        IF(is_number, NULL, text) AS level, wave = 'train' AS in_train
    FROM cells JOIN columns USING (column_name) WHERE column_name NOT IN ('stopid', 'stop_mainmode')
), classes AS (
    SELECT stop_mainmode AS label, (row_number() OVER (ORDER BY stop_mainmode) - 1)::INT AS class_no
    FROM model_stops WHERE stop_mainmode IS NOT NULL GROUP BY stop_mainmode
), texts AS (
    SELECT source, stopid, column_no, column_name, level, in_train,
        count(DISTINCT level) FILTER (in_train) OVER (PARTITION BY column_no) > 50 AS is_wide,
        coalesce(avg(class_no) FILTER (in_train AND level IS NOT NULL) OVER (PARTITION BY column_no, level),
            avg(class_no) FILTER (in_train) OVER (PARTITION BY column_no)) AS mean_class
    FROM features LEFT JOIN classes USING (label) WHERE NOT is_number
), entries AS (
    SELECT source, stopid, 1 AS part, column_no, column_name AS feature, x AS value
    FROM features WHERE is_number
    UNION ALL SELECT source, stopid, 2, column_no, column_name || '_te', mean_class FROM texts WHERE is_wide
    UNION ALL SELECT source, stopid, 3, column_no, column_name || '=' || level, 1 FROM texts
    WHERE NOT is_wide AND level IS NOT NULL
), kept AS (
    SELECT part, column_no, feature FROM entries WHERE source = 'train' GROUP BY 1, 2, 3
    QUALIFY part < 3 OR column_no = (SELECT min(column_no) FROM texts WHERE NOT is_wide)
        OR row_number() OVER (PARTITION BY column_no ORDER BY feature) > 1
), slots AS (
    SELECT feature, (row_number() OVER (ORDER BY part, column_no, feature) - 1)::INT AS slot FROM kept
)
SELECT source, stopid, slot, feature, value FROM entries JOIN slots USING (feature)
