WITH given AS (
    SELECT * REPLACE (
        IF(isfinite(trip_network_dist), trip_network_dist, NULL) AS trip_network_dist,
        IF(isfinite(trip_tottriptime), trip_tottriptime, NULL) AS trip_tottriptime,
        IF(isfinite(stop_starthr), stop_starthr, NULL) AS stop_starthr,
        IF(isfinite(stop_travtime), stop_travtime, NULL) AS stop_travtime)
    FROM (SELECT DISTINCT * EXCLUDE (row_idx) FROM survey_stops)
)
SELECT IF(COLUMNS(['stopid', 'stop_mainmode', 'stop_origpurp1'])
        SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*',
        NULL, COLUMNS(['stopid', 'stop_mainmode', 'stop_origpurp1'])),
    stop_travtime,
    IF(trip_tottriptime <= 0, 0, trip_network_dist / trip_tottriptime) AS trip_speed_ratio,
    IF(hh_hhsize <= 0, 0, hh_totalvehs / hh_hhsize) AS veh_per_person,
    CASE WHEN stop_starthr IS NULL THEN 'Unknown'
        WHEN stop_starthr >= 6 AND stop_starthr < 9 THEN 'Morning_Peak'
        WHEN stop_starthr >= 9 AND stop_starthr < 16 THEN 'Midday'
        WHEN stop_starthr >= 16 AND stop_starthr < 19 THEN 'Evening_Peak'
        ELSE 'Off_Peak' END AS time_category
FROM given
WHERE stop_mainmode NOT SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*'
