SELECT IF(typeof(COLUMNS(*)) = 'VARCHAR' AND (
        COLUMNS(*)::VARCHAR IN ('997', '998', '999', '-1', '-99', '-999')
        OR COLUMNS(*)::VARCHAR
            SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*'),
    NULL, COLUMNS(*))
FROM survey_stops
