-- The treated table with the target and its lags z-scored.
SELECT * EXCLUDE (center, spread) REPLACE (
    (net_demand - center) / spread AS net_demand,
    (net_demand_1 - center) / spread AS net_demand_1,
    (net_demand_7 - center) / spread AS net_demand_7
)
FROM (
    SELECT *, avg(net_demand) OVER s AS center, nullif(stddev_samp(net_demand) OVER s, 0) AS spread
    FROM ${prepare_features} WINDOW s AS (PARTITION BY series_id)
)
