WITH readings AS (SELECT * FROM ${current_readings}),
calendar AS (
    SELECT series_id, min(obs_date) AS first_day, unnest(range(max(obs_date) - min(obs_date) + 1))::INT AS time_idx
    FROM readings GROUP BY series_id
)
SELECT c.series_id, first_day + time_idx AS obs_date, time_idx, today.message_id IS NULL AS is_gap,
    today.net_demand, today.load_mw, today.solar_power, today.wind_power,
    d1.net_demand AS net_demand_1, d7.net_demand AS net_demand_7, d1.load_mw AS load_1, d7.load_mw AS load_7,
    d1.solar_power AS solar_power_1, d7.solar_power AS solar_power_7,
    d1.wind_power AS wind_power_1, d7.wind_power AS wind_power_7
FROM calendar c
LEFT JOIN readings today ON today.series_id = c.series_id AND today.obs_date = first_day + time_idx
LEFT JOIN readings d1 ON d1.series_id = c.series_id AND d1.obs_date = first_day + time_idx - 1
LEFT JOIN readings d7 ON d7.series_id = c.series_id AND d7.obs_date = first_day + time_idx - 7
