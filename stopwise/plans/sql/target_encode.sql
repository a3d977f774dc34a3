WITH classes AS (
    SELECT stop_mainmode, row_number() OVER (ORDER BY stop_mainmode) - 1 AS class_no
    FROM survey_stops
    WHERE stop_mainmode NOT SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*'
    GROUP BY stop_mainmode
)
SELECT stopid, row_idx,
    coalesce(IF(persid IS NULL, NULL, avg(class_no) OVER (PARTITION BY persid)),
        avg(class_no) OVER ()) AS persid_te,
    coalesce(IF(stop_dest_sa1_2016 IS NULL, NULL, avg(class_no) OVER (PARTITION BY stop_dest_sa1_2016)),
        avg(class_no) OVER ()) AS stop_dest_sa1_2016_te,
    coalesce(IF(stop_destsuburb IS NULL, NULL, avg(class_no) OVER (PARTITION BY stop_destsuburb)),
        avg(class_no) OVER ()) AS stop_destsuburb_te
FROM survey_stops LEFT JOIN classes USING (stop_mainmode)
