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
), commonest AS (
    SELECT column_no, level AS usual FROM features WHERE in_train AND level IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY count(*) DESC, level) = 1
), filled AS (
    SELECT features.* REPLACE (
            coalesce(x, median(x) FILTER (in_train) OVER same) AS x, coalesce(level, usual) AS level),
        count(DISTINCT coalesce(level, (x + 0)::VARCHAR)) FILTER (in_train) OVER same AS n_distinct
    FROM features LEFT JOIN commonest USING (column_no) WINDOW same AS (PARTITION BY column_no)
), chosen AS (
    SELECT *, list_position(['stop_starthr', 'stop_travtime', 'stop_origpurp1', 'pers_agegroup',
        'pers_carlicence', 'hh_totalvehs', 'hh_hhinc'], column_name) AS place
    FROM filled WHERE place > 0 AND n_distinct > 0
), indicators AS (
    SELECT place, level AS shown FROM chosen WHERE in_train AND NOT is_number GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY level) > 1
), entries AS (
    SELECT source, stopid, in_train, place, column_name AS feature, x FROM chosen WHERE is_number
    UNION ALL SELECT source, stopid, in_train, place, column_name || '=' || shown, (level = shown)::DOUBLE
    FROM chosen JOIN indicators USING (place)
)
SELECT source, stopid, (dense_rank() OVER (ORDER BY place, feature) - 1)::INT AS slot, feature,
    (x - avg(x) FILTER (in_train) OVER same)
        / coalesce(nullif(stddev_samp(x) FILTER (in_train) OVER same, 0), 1) AS value
FROM entries WINDOW same AS (PARTITION BY feature)
