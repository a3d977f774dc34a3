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
), fields AS (
    SELECT unnest([
        'stopid', 'persid', 'hh_travdate', 'stop_mainmode', 'stop_origpurp1', 'stop_starthr',
        'stop_travtime', 'stop_network_dist', 'hh_hhsize', 'hh_hhinc', 'veh_vehyear', 'stop_remark']) AS field,
        unnest(range(1, 13))::INT AS field_no, unnest([*COLUMNS(*)]) AS text
    FROM records
)
SELECT field, field_no, count(*) - count(text) AS n_null, count(*) FILTER (text SIMILAR TO '[+-]?\d+') AS n_integer,
    count(*) FILTER (text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') - n_integer AS n_decimal,
    count(text) - n_integer - n_decimal AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
        WHEN n_integer > 0 THEN 'integer' ELSE 'empty' END AS inferred_type
FROM fields GROUP BY field, field_no
