WITH unbounded AS (
    SELECT DISTINCT series_id, obs_date, net_demand,
        CASE WHEN net_demand > 50 THEN net_demand WHEN net_demand > 0 THEN ln(exp(net_demand) - 1) END AS u
    FROM demand_history
)
SELECT series_id, obs_date, avg(u) OVER s AS center, stddev_samp(u) OVER s AS spread,
    (u - center) / nullif(spread, 0) AS encoded, CASE WHEN encoded IS NOT NULL THEN net_demand END AS decoded
FROM unbounded
WINDOW s AS (PARTITION BY series_id)
