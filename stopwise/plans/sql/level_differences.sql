WITH stops AS (
    SELECT 'train' AS source, * FROM model_stops WHERE stop_mainmode IS NOT NULL
    UNION ALL SELECT 'holdout', * FROM holdout_stops
), cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT source AS wave,
                {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM stops
        ) ON COLUMNS(* EXCLUDE (wave)) INTO NAME column_name VALUE cell
    )
)
SELECT column_name, text AS level, count(*) FILTER (wave = 'train') AS n_train,
    count(*) FILTER (wave = 'holdout') AS n_holdout,
    CASE WHEN n_train = 0 THEN 'holdout_only' WHEN n_holdout = 0 THEN 'train_only' ELSE 'both' END
        AS presence
FROM cells WHERE NOT is_number AND text IS NOT NULL AND column_name NOT IN ('source', 'stopid')
GROUP BY column_name, text
