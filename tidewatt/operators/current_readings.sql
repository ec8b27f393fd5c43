-- The latest usable message of each series and day.
SELECT * FROM demand_feed
WHERE series_id IS NOT NULL AND obs_date IS NOT NULL AND net_demand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY received_at DESC, message_id DESC) = 1
