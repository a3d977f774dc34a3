WITH classes AS (
    SELECT stop_mainmode AS label, count(*) AS n_rows FROM survey_stops
    WHERE stop_mainmode NOT SIMILAR TO '[\t-\r\x{85}\pZ]*(|Missing|missing|N/A|NA|n/a)[\t-\r\x{85}\pZ]*'
    GROUP BY label
)
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS row_share,
    row_number() OVER largest_first::INT AS rank_no,
    sum(n_rows) OVER largest_first / sum(n_rows) OVER () AS cum_share, row_share < 0.02 AS rare
FROM classes WINDOW largest_first AS (ORDER BY n_rows DESC, label)
