WITH flags AS (
    SELECT area_id, COLUMNS(* EXCLUDE (
        series_id, area_id, obs_date, load_mw, solar_power, wind_power, line_no, usage_set, is_future
    )) IS NULL
    FROM ${distinct_days}
)
SELECT area_id, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_null, n_null / n_rows AS null_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (area_id)) INTO NAME column_name VALUE missing)
GROUP BY area_id, column_name
