WITH readings AS (
    SELECT series_id, obs_date, first(net_demand ORDER BY received_at, message_id) AS reading
    FROM demand_feed
    WHERE series_id IS NOT NULL AND net_demand IS NOT NULL AND received_at < obs_date + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT today.series_id, today.obs_date + 1 AS feature_date, today.reading AS net_demand_1,
    max(earlier.reading) FILTER (earlier.obs_date = today.obs_date - 6) AS net_demand_7,
    CASE WHEN count(*) = 7 THEN avg(earlier.reading) END AS net_demand_1_trend
FROM readings today
JOIN readings earlier ON earlier.series_id = today.series_id AND today.obs_date - earlier.obs_date BETWEEN 0 AND 6
GROUP BY ALL
