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
)
SELECT source, stopid,
    max(x) FILTER (column_name = 'stop_starthr') AS stop_starthr,
    max(x) FILTER (column_name = 'stop_travtime') AS stop_travtime,
    max(x) FILTER (column_name = 'stop_duration') AS stop_duration,
    max(x) FILTER (column_name = 'stop_network_dist') AS stop_network_dist,
    max(x) FILTER (column_name = 'trip_network_dist') AS trip_network_dist,
    max(x) FILTER (column_name = 'trip_tottriptime') AS trip_tottriptime,
    max(x) FILTER (column_name = 'trip_waittime') AS trip_waittime,
    max(x) FILTER (column_name = 'hh_transit_dist') AS hh_transit_dist,
    max(x) FILTER (column_name = 'trip_tripstages') AS trip_tripstages,
    max(x) FILTER (column_name = 'pers_age') AS pers_age,
    max(x) FILTER (column_name = 'hh_hhsize') AS hh_hhsize,
    max(x) FILTER (column_name = 'hh_adults') AS hh_adults,
    max(x) FILTER (column_name = 'hh_totalvehs') AS hh_totalvehs,
    max(x) FILTER (column_name = 'hh_cars') AS hh_cars,
    max(x) FILTER (column_name = 'hh_mbikes') AS hh_mbikes,
    max(x) FILTER (column_name = 'hh_totalbikes') AS hh_totalbikes,
    max(x) FILTER (column_name = 'hh_surveyyear') AS hh_surveyyear,
    max(level) FILTER (column_name = 'stop_origpurp1') AS stop_origpurp1,
    max(level) FILTER (column_name = 'stop_destpurp1') AS stop_destpurp1,
    max(level) FILTER (column_name = 'stop_destplace') AS stop_destplace,
    max(level) FILTER (column_name = 'stop_origsuburb') AS stop_origsuburb,
    max(level) FILTER (column_name = 'stop_destsuburb') AS stop_destsuburb,
    max(level) FILTER (column_name = 'stop_company') AS stop_company,
    max(level) FILTER (column_name = 'pers_sex') AS pers_sex,
    max(level) FILTER (column_name = 'pers_agegroup') AS pers_agegroup,
    max(level) FILTER (column_name = 'pers_carlicence') AS pers_carlicence,
    max(level) FILTER (column_name = 'pers_mainact') AS pers_mainact,
    max(level) FILTER (column_name = 'pers_occupation') AS pers_occupation,
    max(level) FILTER (column_name = 'pers_transitpass') AS pers_transitpass,
    max(level) FILTER (column_name = 'hh_hhinc') AS hh_hhinc,
    max(level) FILTER (column_name = 'hh_dwelltype') AS hh_dwelltype,
    max(level) FILTER (column_name = 'hh_residency') AS hh_residency
FROM (SELECT * REPLACE (IF(n_distinct >= 2, column_name, NULL) AS column_name) FROM filled)
GROUP BY source, stopid
