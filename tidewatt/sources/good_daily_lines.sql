-- The good lines of the daily extracts, with their values in a map by column name.
WITH lines AS (SELECT * FROM ${split_lines} WHERE file_kind = 'daily'),
headers AS (
    SELECT file_id, [
        CASE name WHEN 'date' THEN 'obs_date' WHEN 'load' THEN 'load_mw' WHEN 'temp' THEN 'temp_k'
            WHEN 'year' THEN 'cal_year' WHEN 'month' THEN 'cal_month' ELSE name END
        FOR name IN [replace(lower(field), '.', '_') FOR field IN fields]
    ] AS names
    FROM lines WHERE line_no = 0
), cells AS (
    SELECT file_id, line_no, series_id, received_at, unnest(names) AS name,
        nullif(nullif(unnest(fields), ''), 'NA') AS cell
    FROM lines JOIN headers USING (file_id)
    WHERE line_no > 0 AND len(fields) = len(names) AND list_unique(names) = len(names)
), types AS (
    SELECT column_name AS name, column_type FROM (DESCRIBE demand_history)
)
SELECT file_id, line_no, series_id, received_at,
    max(TRY_CAST(cell AS DATE)) FILTER (name = 'obs_date' AND cell SIMILAR TO '\d{4}-\d{2}-\d{2}') AS obs_date,
    map_from_entries(list((name, TRY_CAST(cell AS DOUBLE)))) AS v
FROM cells LEFT JOIN types USING (name)
GROUP BY file_id, line_no, series_id, received_at
HAVING obs_date IS NOT NULL AND bool_and(cell IS NULL OR CASE column_type
    WHEN 'INTEGER' THEN cell SIMILAR TO '[+-]?\d+' AND TRY_CAST(cell AS INT) IS NOT NULL
    WHEN 'DOUBLE' THEN cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)
    ELSE true END)
