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
), pooled AS (
    SELECT source, stopid, column_name,
        count(level) FILTER (in_train) OVER (PARTITION BY column_name, level) AS n,
        count(level) FILTER (in_train) OVER (PARTITION BY column_name) AS total,
        IF(level IS NULL OR (n > 0 AND 100 * n >= total), level, 'other') AS kept
    FROM features
)
SELECT source, stopid,
    max(kept) FILTER (column_name = 'stop_origpurp1') AS stop_origpurp1,
    max(kept) FILTER (column_name = 'stop_destpurp1') AS stop_destpurp1,
    max(kept) FILTER (column_name = 'stop_destplace') AS stop_destplace,
    max(kept) FILTER (column_name = 'stop_origsuburb') AS stop_origsuburb,
    max(kept) FILTER (column_name = 'stop_destsuburb') AS stop_destsuburb,
    max(kept) FILTER (column_name = 'stop_company') AS stop_company,
    max(kept) FILTER (column_name = 'pers_sex') AS pers_sex,
    max(kept) FILTER (column_name = 'pers_agegroup') AS pers_agegroup,
    max(kept) FILTER (column_name = 'pers_carlicence') AS pers_carlicence,
    max(kept) FILTER (column_name = 'pers_mainact') AS pers_mainact,
    max(kept) FILTER (column_name = 'pers_occupation') AS pers_occupation,
    max(kept) FILTER (column_name = 'pers_transitpass') AS pers_transitpass,
    max(kept) FILTER (column_name = 'hh_hhinc') AS hh_hhinc,
    max(kept) FILTER (column_name = 'hh_dwelltype') AS hh_dwelltype,
    max(kept) FILTER (column_name = 'hh_residency') AS hh_residency
FROM pooled GROUP BY source, stopid
