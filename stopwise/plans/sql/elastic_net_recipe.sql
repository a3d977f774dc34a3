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
), filled AS (
    SELECT * REPLACE (
        coalesce(x, median(x) FILTER (in_train) OVER (PARTITION BY column_no)) AS x,
        IF(is_number, NULL, coalesce(level, 'unknown')) AS level)
    FROM features WHERE NOT regexp_matches(column_name, 'id|index|record')
), pooled AS (
    SELECT * REPLACE (IF(100 * count(*) FILTER (in_train) OVER (PARTITION BY column_no, level)
        >= count(*) FILTER (in_train) OVER (PARTITION BY column_no), level, 'other') AS level)
    FROM filled
), encoded AS (
    SELECT source, stopid, column_no, column_name,
        IF(count(DISTINCT x) FILTER (in_train) OVER same >= 2,
            (x - avg(x) FILTER (in_train) OVER same) / stddev_samp(x) FILTER (in_train) OVER same, NULL) AS z,
        IF(count(DISTINCT level) FILTER (in_train) OVER same >= 2
            AND bool_or(in_train) OVER (PARTITION BY column_no, level),
            column_name || '=' || level, NULL) AS indicator
    FROM pooled WINDOW same AS (PARTITION BY column_no)
)
SELECT source, stopid,
    max(z) FILTER (column_name = 'stop_starthr') AS stop_starthr,
    max(z) FILTER (column_name = 'stop_travtime') AS stop_travtime,
    max(z) FILTER (column_name = 'stop_duration') AS stop_duration,
    max(z) FILTER (column_name = 'stop_network_dist') AS stop_network_dist,
    max(z) FILTER (column_name = 'trip_network_dist') AS trip_network_dist,
    max(z) FILTER (column_name = 'trip_tottriptime') AS trip_tottriptime,
    max(z) FILTER (column_name = 'trip_waittime') AS trip_waittime,
    max(z) FILTER (column_name = 'hh_transit_dist') AS hh_transit_dist,
    max(z) FILTER (column_name = 'trip_tripstages') AS trip_tripstages,
    max(z) FILTER (column_name = 'pers_age') AS pers_age,
    max(z) FILTER (column_name = 'hh_hhsize') AS hh_hhsize,
    max(z) FILTER (column_name = 'hh_adults') AS hh_adults,
    max(z) FILTER (column_name = 'hh_totalvehs') AS hh_totalvehs,
    max(z) FILTER (column_name = 'hh_cars') AS hh_cars,
    max(z) FILTER (column_name = 'hh_mbikes') AS hh_mbikes,
    max(z) FILTER (column_name = 'hh_totalbikes') AS hh_totalbikes,
    max(z) FILTER (column_name = 'hh_surveyyear') AS hh_surveyyear,
    coalesce(list(indicator ORDER BY column_no) FILTER (indicator IS NOT NULL), []) AS indicators
FROM encoded GROUP BY source, stopid
