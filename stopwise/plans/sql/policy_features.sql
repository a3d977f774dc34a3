WITH given AS (
    SELECT * REPLACE (
        IF(isfinite(trip_network_dist), trip_network_dist, NULL) AS trip_network_dist,
        IF(isfinite(trip_tottriptime), trip_tottriptime, NULL) AS trip_tottriptime,
        IF(isfinite(stop_starthr), stop_starthr, NULL) AS stop_starthr)
    FROM survey_stops
)
SELECT stopid, row_idx,
    IF(hh_hhsize <= 0, 0, hh_totalvehs / hh_hhsize) AS veh_per_person,
    IF(hh_adults <= 0, 0, hh_totalvehs / hh_adults) AS veh_per_adult,
    IF(trip_tottriptime <= 0, 0, trip_network_dist / trip_tottriptime) AS trip_speed,
    CASE WHEN stop_starthr IS NULL THEN 'Unknown'
        WHEN stop_starthr >= 6 AND stop_starthr < 9 THEN 'Morning_Peak'
        WHEN stop_starthr >= 9 AND stop_starthr < 16 THEN 'Midday'
        WHEN stop_starthr >= 16 AND stop_starthr < 19 THEN 'Evening_Peak'
        ELSE 'Off_Peak' END AS time_period,
    IF(hh_travdate SIMILAR TO '\d{4}-\d\d-\d\d', isodow(TRY_CAST(hh_travdate AS DATE)) >= 6, NULL) AS is_weekend,
    coalesce(pers_carlicence IN ('Full', 'Provisional') AND hh_cars > 0, false) AS has_license_and_car,
    CASE WHEN trip_network_dist >= 50 THEN 'Very_Long' WHEN trip_network_dist >= 15 THEN 'Long'
        WHEN trip_network_dist >= 5 THEN 'Medium' WHEN trip_network_dist >= 1 THEN 'Short'
        WHEN trip_network_dist < 1 THEN 'Very_Short' END AS dist_category
FROM given
