WITH offers AS (
    SELECT * FROM ${dated_forecasts}
    UNION ALL BY NAME
    SELECT series_id, obs_date, 'forest' AS model_name, forest AS forecast FROM ${dated_forest}
    UNION ALL BY NAME
    SELECT lines.*, received_at FROM ${ingest_forecast_files} lines JOIN inbox_files USING (file_id)
)
SELECT series_id, obs_date, model_name, forecast, file_id AS source_file_id
FROM offers
WHERE forecast IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date, model_name ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC
) = 1
