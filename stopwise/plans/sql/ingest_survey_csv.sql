WITH raw AS (
    SELECT unnest(regexp_extract(line || ',', '^' || repeat('("(?:[^"]|"")*"|[^",][^,]*|),', 12) || '$', [
        'stopid', 'persid', 'hh_travdate', 'stop_mainmode', 'stop_origpurp1', 'stop_starthr',
        'stop_travtime', 'stop_network_dist', 'hh_hhsize', 'hh_hhinc', 'veh_vehyear', 'stop_remark']))
    FROM stop_csv_lines
    WHERE (line || ',') SIMILAR TO '(("([^"]|"")*"|[^",][^,]*|),){12}'
        AND line <> 'stopid,persid,hh_travdate,stop_mainmode,stop_origpurp1,stop_starthr,'
            || 'stop_travtime,stop_network_dist,hh_hhsize,hh_hhinc,veh_vehyear,stop_remark'
), unquoted AS (
    SELECT IF(COLUMNS(*) LIKE '"%', replace(regexp_replace(COLUMNS(*), '^"|"$', '', 'g'), '""', '"'), COLUMNS(*))
    FROM raw
), records AS (
    SELECT IF(COLUMNS(*) IN ('', 'NA', 'N/A'), NULL, COLUMNS(*)) FROM unquoted
)
SELECT * REPLACE (stop_starthr::DOUBLE AS stop_starthr, stop_travtime::DOUBLE AS stop_travtime,
    stop_network_dist::DOUBLE AS stop_network_dist, hh_hhsize::INT AS hh_hhsize)
FROM records
WHERE coalesce(COLUMNS('starthr|travtime|dist'), '0') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    AND isfinite(TRY_CAST(coalesce(COLUMNS('starthr|travtime|dist'), '0') AS DOUBLE))
    AND (hh_hhsize IS NULL OR (hh_hhsize SIMILAR TO '[+-]?\d+' AND TRY_CAST(hh_hhsize AS INT) IS NOT NULL))
