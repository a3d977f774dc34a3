WITH cells AS (
    SELECT * EXCLUDE (cell), cell.kind <> 'VARCHAR' AS is_number, cell.text,
        IF(is_number AND isfinite(TRY_CAST(cell.text AS DOUBLE)), TRY_CAST(cell.text AS DOUBLE), NULL) AS x
    FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM survey_stops
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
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
)
SELECT * FROM outliers
