WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT row_number() OVER () AS row_no,
                {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell
    )
), columns AS (
    SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE survey_stops)
), numbers AS (
    SELECT row_no, column_no, column_name, x FROM cells JOIN columns USING (column_name)
    WHERE x IS NOT NULL
), pairs AS (
    SELECT a.column_name AS var1, b.column_name AS var2, count(*) AS n_rows,
        corr(a.x, b.x) AS r, abs(r) AS abs_r
    FROM numbers a JOIN numbers b ON a.row_no = b.row_no AND a.column_no < b.column_no
    GROUP BY 1, 2 HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs_r >= 0.95
)
SELECT * FROM pairs
