WITH chosen AS (
    SELECT column_name AS name, ordinal_position AS place FROM information_schema.columns
    WHERE table_name = 'demand_history' AND ordinal_position BETWEEN 4 AND 26
), cells AS (
    SELECT series_id, area_id, obs_date, name, place, cell
    FROM (
        UNPIVOT (SELECT DISTINCT * FROM demand_history)
        ON COLUMNS(* EXCLUDE (series_id, area_id, obs_date)) INTO NAME name VALUE cell
    ) JOIN chosen USING (name)
    QUALIFY count(*) OVER (PARTITION BY series_id, obs_date) = 23
)
SELECT area_id, a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
    CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell) THEN corr(a.cell, b.cell) END AS correlation
FROM cells a JOIN cells b USING (series_id, area_id, obs_date)
WHERE a.place <= b.place
GROUP BY ALL
