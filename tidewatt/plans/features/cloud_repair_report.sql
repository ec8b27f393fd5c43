WITH years AS (
    SELECT series_id, cal_year, column_name, count(raw) AS n_values,
        min(raw) AS raw_min, avg(raw) AS raw_mean, max(raw) AS raw_max,
        cal_year NOT BETWEEN 2013 AND 2017 AS is_stable, CASE column_name WHEN 'nebulosity' THEN 58 ELSE 65 END AS floor
    FROM ${distinct_days} UNPIVOT INCLUDE NULLS (raw FOR column_name IN (nebulosity, nebulosity_weighted))
    GROUP BY series_id, cal_year, column_name
)
SELECT series_id, cal_year, column_name, n_values,
    CASE WHEN NOT is_stable AND raw_min = raw_max THEN n_values ELSE 0 END AS n_lost, raw_min, raw_mean, raw_max,
    CASE WHEN is_stable THEN raw_min WHEN raw_min < raw_max THEN floor END AS repaired_min,
    CASE WHEN is_stable THEN raw_mean
        ELSE floor + (96 - floor) * (raw_mean - raw_min) / nullif(raw_max - raw_min, 0) END AS repaired_mean,
    CASE WHEN is_stable THEN raw_max WHEN raw_min < raw_max THEN 96 END AS repaired_max
FROM years
