WITH days AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS gap FROM ${distinct_days}
), stored AS (
    SELECT series_id, count(*) AS n_rows
    FROM (SELECT series_id FROM demand_history UNION ALL SELECT series_id FROM demand_future) GROUP BY ALL
), report AS (
    SELECT d.series_id, n_rows, count(*) AS n_days, min(d.obs_date) AS first_date, max(d.obs_date) AS last_date,
        last_date - first_date + 1 - n_days AS missing_days, coalesce(max(d.gap), 0) AS longest_gap,
        count(*) FILTER (NOT d.is_future AND d.net_demand IS NULL) AS null_targets,
        count(*) FILTER (abs(d.net_demand_1 - day_before.net_demand) > 0.5) AS lag_1_mismatches,
        count(*) FILTER (abs(d.net_demand_7 - week_before.net_demand) > 0.5) AS lag_7_mismatches,
        count(*) FILTER (abs(d.net_demand - (d.load_mw - d.solar_power - d.wind_power)) > 0.5) AS balance_errors
    FROM days d JOIN stored ON stored.series_id = d.series_id
    LEFT JOIN days day_before ON day_before.series_id = d.series_id AND day_before.obs_date = d.obs_date - 1
    LEFT JOIN days week_before ON week_before.series_id = d.series_id AND week_before.obs_date = d.obs_date - 7
    GROUP BY d.series_id, n_rows
)
SELECT *,
    n_rows = n_days
        AND missing_days + null_targets + lag_1_mismatches + lag_7_mismatches + balance_errors = 0 AS is_clean
FROM report
