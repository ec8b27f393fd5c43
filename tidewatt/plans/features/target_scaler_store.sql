SELECT series_id, obs_date, avg(net_demand) OVER s AS center, stddev_samp(net_demand) OVER s AS spread,
    (net_demand - center) / nullif(spread, 0) AS target_z,
    (net_demand_1 - center) / nullif(spread, 0) AS lag_1_z,
    (net_demand_7 - center) / nullif(spread, 0) AS lag_7_z,
    CASE WHEN spread > 0 THEN net_demand END AS restored
FROM ${distinct_days}
WINDOW s AS (PARTITION BY series_id)
