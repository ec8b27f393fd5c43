-- The forest's undated lines on their days.
SELECT DISTINCT series_id,
    CASE split_name WHEN 'train' THEN first_day ELSE DATE '2022-09-02' END + (line_no - 1) AS obs_date, forest
FROM preds_forest
LEFT JOIN (SELECT series_id, min(obs_date) AS first_day FROM demand_history GROUP BY ALL) USING (series_id)
WHERE split_name = 'test' OR (split_name = 'train' AND obs_date <= DATE '2022-09-01')
