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
), centred AS (
    SELECT column_name, x, IF(count(x) OVER same >= 30, median(x) OVER same, NULL) AS median
    FROM cells WHERE is_number WINDOW same AS (PARTITION BY column_name)
), spread AS (
    SELECT *, median(abs(x - median)) OVER (PARTITION BY column_name) AS mad FROM centred
), outliers AS (
    SELECT column_name, count(x) AS n_values, median, mad,
        IF(mad > 0, count(*) FILTER (abs(x - median) / nullif(mad, 0) > 7), NULL) AS n_outliers,
        100 * n_outliers / nullif(n_values, 0) AS outlier_pct,
        coalesce(round(outlier_pct, 3) >= 1, false) AS reported
    FROM spread GROUP BY column_name, median, mad
), zeros AS (
    SELECT column_name, count(x) AS n_values, count(*) FILTER (x = 0) AS n_zero,
        100 * n_zero / n_values AS zero_pct
    FROM cells WHERE x IS NOT NULL GROUP BY column_name HAVING round(zero_pct, 2) >= 90
), wide AS (
    SELECT column_name, count(*) AS n_rows,
        count(DISTINCT text) FILTER (text NOT IN ('', 'NA')) AS n_distinct,
        100 * n_distinct / n_rows AS distinct_pct
    FROM cells WHERE NOT is_number GROUP BY column_name
    HAVING n_distinct > 100 OR round(distinct_pct, 2) > 50
)
SELECT 'shape' AS section, 'rows' AS subject, count(*)::DOUBLE AS figure FROM survey_stops
UNION ALL SELECT 'shape', 'columns', count(*) FROM columns
UNION ALL SELECT 'shape', IF(column_type = 'VARCHAR', 'non_numeric', 'numeric'), count(*)
    FROM (DESCRIBE survey_stops) GROUP BY 2
UNION ALL SELECT 'missing', column_name,
    100 * avg(IF(is_number, x IS NULL, coalesce(text, '') IN ('', 'NA'))::INT) AS pct
    FROM cells GROUP BY 2 HAVING pct > 0
UNION ALL SELECT 'outliers', column_name, outlier_pct FROM outliers WHERE reported
UNION ALL SELECT 'high_cardinality', column_name, n_distinct FROM wide
UNION ALL SELECT 'zero_inflated', column_name, zero_pct FROM zeros
UNION ALL SELECT 'correlated', var1 || '~' || var2, r FROM pairs
