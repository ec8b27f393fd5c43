WITH arrivals AS (
    SELECT series_id, obs_date, min(received_at) AS first_received_at, count(DISTINCT message_id) > 1 AS is_revised
    FROM demand_feed WHERE net_demand IS NOT NULL GROUP BY ALL
)
SELECT series_id, obs_date, message_id, received_at, first_received_at, is_revised,
    net_demand, load_mw, solar_power, wind_power
FROM ${current_readings} JOIN arrivals USING (series_id, obs_date)
