WITH good AS (
    SELECT file_id, line_no, obs_date FROM ${good_daily_lines}
    UNION SELECT file_id, line_no, obs_date FROM ${ingest_forecast_files}
)
SELECT file_id, series_id, file_kind, count(line_no) AS n_lines, count(obs_date) AS n_good, n_lines - n_good AS n_bad,
    min(obs_date) AS first_date, max(obs_date) AS last_date,
    CASE WHEN n_lines = 0 THEN 'empty' WHEN n_good = 0 THEN 'rejected' WHEN n_bad = 0 THEN 'accepted'
        ELSE 'partial' END AS verdict
FROM inbox_files
LEFT JOIN (SELECT file_id, line_no FROM ${split_lines} WHERE line_no > 0) USING (file_id)
LEFT JOIN good USING (file_id, line_no)
GROUP BY file_id, series_id, file_kind
