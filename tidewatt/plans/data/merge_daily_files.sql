WITH stored AS (SELECT DISTINCT * EXCLUDE (area_id) FROM demand_history),
winners AS (
    SELECT lines.* EXCLUDE (line_no) RENAME (file_id AS source_file_id)
    FROM ${ingest_daily_files} lines JOIN inbox_files files ON lines.file_id = files.file_id
    QUALIFY row_number() OVER (
        PARTITION BY lines.series_id, obs_date ORDER BY received_at DESC, lines.file_id DESC, line_no DESC
    ) = 1
), merged AS (
    SELECT 'kept' AS change_kind, * FROM stored ANTI JOIN winners USING (series_id, obs_date)
    UNION ALL BY NAME
    SELECT 'updated' AS change_kind, * FROM winners SEMI JOIN stored USING (series_id, obs_date)
    UNION ALL BY NAME
    SELECT 'inserted' AS change_kind, * FROM winners ANTI JOIN stored USING (series_id, obs_date)
)
SELECT series_id, obs_date, change_kind, source_file_id, * EXCLUDE (series_id, obs_date, change_kind, source_file_id)
FROM merged
