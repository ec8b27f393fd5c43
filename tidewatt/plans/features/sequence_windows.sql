WITH remaining AS (
    SELECT * FROM (SELECT DISTINCT * FROM demand_history)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) > 2
)
SELECT series_id, obs_date, (row_number() OVER w - 1)::INT AS time_idx, (count(*) OVER e)::INT AS encoder_length,
    min(obs_date) OVER e AS encoder_start, max(obs_date) OVER e AS encoder_end,
    (count(*) OVER e - count(net_demand) OVER e)::INT AS encoder_nulls,
    avg(net_demand) OVER e AS encoder_mean, stddev_samp(net_demand) OVER e AS encoder_sd,
    min(net_demand) OVER e AS encoder_min, max(net_demand) OVER e AS encoder_max,
    CASE WHEN lead(obs_date) OVER w IS NULL THEN 1 ELSE 2 END AS horizon_length,
    net_demand AS target_1, lead(net_demand) OVER w AS target_2
FROM remaining
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date), e AS (w ROWS BETWEEN 366 PRECEDING AND 1 PRECEDING)
QUALIFY time_idx >= 183
