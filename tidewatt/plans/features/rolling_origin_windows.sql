WITH days AS (
    SELECT series_id, obs_date, net_demand, net_demand_1, temp_k, government_response_index, false AS is_padding,
        (row_number() OVER e - 1)::INT AS time_idx, min(obs_date) OVER e AS encoder_start,
        max(obs_date) OVER e AS encoder_end, avg(net_demand_1) OVER e AS encoder_mean
    FROM ${distinct_days} LEFT JOIN policy_indices USING (obs_date)
    WINDOW e AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 366 PRECEDING AND 1 PRECEDING)
), padded AS (
    SELECT * FROM days
    UNION ALL
    SELECT * REPLACE (obs_date + 1 AS obs_date, time_idx + 1 AS time_idx, true AS is_padding)
    FROM (SELECT DISTINCT ON (series_id) * FROM days ORDER BY series_id, obs_date DESC)
), origins AS (
    SELECT *, unnest([1, 2]) AS step_no FROM days WHERE time_idx >= 366
)
SELECT o.series_id, o.obs_date AS origin_date, step_no, h.obs_date AS horizon_date, h.time_idx, h.is_padding,
    o.encoder_start, o.encoder_end, o.encoder_mean, o.net_demand_1 AS known_lag, h.temp_k,
    coalesce(h.net_demand, 40000) AS target_filled, coalesce(h.government_response_index, 0) AS response_filled
FROM origins o JOIN padded h ON h.series_id = o.series_id AND h.time_idx = o.time_idx + step_no - 1
