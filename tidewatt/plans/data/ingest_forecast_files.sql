WITH lines AS (SELECT * FROM ${split_lines} WHERE line_no > 0),
layouts(file_kind, width, place, model_name) AS (
    VALUES ('forest', 1, 1, 'forest'), ('additive', 2, 2, 'additive'), ('boosted', 2, 1, 'boosted')
    UNION ALL SELECT 'quantile', 8, range + 2, 'q' || range FROM range(7)
), cells AS (
    SELECT file_id, line_no, model_name, series_id, nullif(nullif(fields[place], ''), 'NA') AS cell,
        CASE WHEN file_kind <> 'boosted' THEN DATE '2022-09-01' + line_no
            WHEN fields[2] SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN TRY_CAST(fields[2] AS DATE) END AS obs_date
    FROM lines JOIN layouts USING (file_kind)
    WHERE len(fields) = width
)
SELECT file_id, line_no, model_name, series_id, obs_date, TRY_CAST(cell AS DOUBLE) AS forecast
FROM cells
WHERE obs_date IS NOT NULL
QUALIFY bool_and(
    cell IS NULL OR (cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND coalesce(isfinite(forecast), false))
) OVER (PARTITION BY file_id, line_no)
