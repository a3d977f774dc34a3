WITH chosen AS (
    SELECT stopid, row_idx, COLUMNS('(duration|dephr|deptime|arrhr|arrtime|travtime|waittime)$')
    FROM survey_stops
), given AS (
    SELECT stopid, row_idx, IF(isfinite(COLUMNS('^(stop|trip)_.*')), COLUMNS('^(stop|trip)_.*'), NULL)
    FROM chosen
), summed AS (
    SELECT * REPLACE (coalesce(trip_duration, trip_travtime + trip_waittime) AS trip_duration)
    FROM given
), lasting AS (
    SELECT * REPLACE (
        coalesce(stop_duration, median(stop_duration) OVER ()) AS stop_duration,
        coalesce(trip_duration, median(trip_duration) OVER ()) AS trip_duration)
    FROM summed
), leaving AS (
    SELECT * REPLACE (
        coalesce(stop_dephr, stop_arrhr - stop_duration / 60) AS stop_dephr,
        coalesce(stop_deptime, stop_arrtime - stop_duration) AS stop_deptime,
        coalesce(trip_dephr, trip_arrhr - trip_duration / 60) AS trip_dephr,
        coalesce(trip_deptime, trip_arrtime - trip_duration) AS trip_deptime)
    FROM lasting
), typical AS (
    SELECT name, round_even(x, 0) AS whole
    FROM (UNPIVOT leaving ON COLUMNS('_dep') INTO NAME name VALUE x) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, whole) = 1
)
SELECT stopid, row_idx,
    stop_duration,
    coalesce(stop_dephr, (SELECT whole FROM typical WHERE name = 'stop_dephr')) AS stop_dephr,
    coalesce(stop_deptime, (SELECT whole FROM typical WHERE name = 'stop_deptime')) AS stop_deptime,
    trip_duration,
    coalesce(trip_dephr, (SELECT whole FROM typical WHERE name = 'trip_dephr')) AS trip_dephr,
    coalesce(trip_deptime, (SELECT whole FROM typical WHERE name = 'trip_deptime')) AS trip_deptime
FROM leaving
