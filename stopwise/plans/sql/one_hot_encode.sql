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
), levels AS (
    SELECT column_no, level, row_number() OVER (PARTITION BY column_no ORDER BY level) = 1 AS is_first,
        unnest(['all', 'drop_first', 'first_full']) AS layout
    FROM features WHERE in_train AND level IS NOT NULL GROUP BY column_no, level
), indicators AS (
    SELECT layout, column_no, level,
        (row_number() OVER (PARTITION BY layout ORDER BY column_no, level) - 1)::INT AS place
    FROM levels
    WHERE layout = 'all' OR NOT is_first OR (layout = 'first_full'
        AND column_no = (SELECT min(column_no) FROM features WHERE NOT is_number))
)
SELECT source, stopid, layout, (SELECT count(*) FROM indicators i WHERE i.layout = f.layout)::INT AS width,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS ones
FROM (SELECT *, unnest(['all', 'drop_first', 'first_full']) AS layout FROM features) f
LEFT JOIN indicators USING (layout, column_no, level)
GROUP BY source, stopid, layout
