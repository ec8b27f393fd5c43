WITH days AS (SELECT DISTINCT series_id, obs_date, net_demand FROM demand_history WHERE net_demand IS NOT NULL),
simple AS (
    SELECT *, lag(net_demand) OVER w AS lag_1,
        avg(net_demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7
    FROM days WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
    QUALIFY lag(obs_date, 7) OVER w = obs_date - 7
), shifts AS (
    SELECT series_id, avg(net_demand - mean_7) + 0.8416212335729144 * stddev_samp(net_demand - mean_7) AS shift
    FROM simple WHERE obs_date <= DATE '2021-09-01' GROUP BY ALL HAVING count(*) > 1
), errors AS (
    SELECT series_id, unnest(['lag_1', 'mean_7', 'mean_7_shifted']) AS model_name,
        net_demand - unnest([lag_1, mean_7, mean_7 + shift]) AS r
    FROM simple JOIN shifts USING (series_id) WHERE obs_date > DATE '2021-09-01'
), scores AS (
    SELECT series_id, model_name, count(*) AS n_days, avg(greatest(0.8 * r, -0.2 * r)) AS pinball,
        pinball - min(pinball) OVER (PARTITION BY series_id) <= 1e-9 AS tied
    FROM errors GROUP BY series_id, model_name
)
SELECT * EXCLUDE (tied), model_name = min(model_name) FILTER (tied) OVER (PARTITION BY series_id) AS is_best FROM scores
