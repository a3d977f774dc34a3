WITH chosen AS (
    SELECT stopid, row_idx,
        stop_fullmode, stop_origpurp1, stop_origpurp2, stop_origplace, stop_origsuburb,
        stop_origregion, stop_destpurp1, stop_destpurp2, stop_destplace, stop_destsuburb,
        stop_destregion, stop_company, stop_tickettype, stop_remark, trip_linkmode,
        trip_stated_dist, trip_origpurp, trip_origplace, trip_origsuburb, trip_destpurp,
        trip_destplace, trip_destsuburb, trip_homebased, trip_frequency, trip_mode1, trip_mode2,
        trip_mode3, trip_mode4, trip_mode5, trip_mode6, trip_mode7, trip_mode8, trip_mode9
    FROM survey_stops
), commonest AS (
    SELECT name, level
    FROM (UNPIVOT chosen ON COLUMNS(* EXCLUDE (stopid, row_idx)) INTO NAME name VALUE level)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, level) = 1
        AND 2 * sum(count(*)) OVER (PARTITION BY name) > (SELECT count(*) FROM chosen)
)
SELECT stopid, row_idx,
    coalesce(COLUMNS(* EXCLUDE (stopid, row_idx, fills)),
        fills[alias(COLUMNS(* EXCLUDE (stopid, row_idx, fills)))])
FROM (SELECT *, (SELECT map_from_entries(list((name, level))) FROM commonest) AS fills FROM chosen)
