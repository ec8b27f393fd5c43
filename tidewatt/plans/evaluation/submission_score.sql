WITH lines AS (
    SELECT DISTINCT series_id, obs_date, usage_set,
        unnest(['additive', 'boosted', 'q0', 'q1', 'q2', 'q3', 'q4', 'q5', 'q6']) AS model_name
    FROM demand_future
), errors AS (
    SELECT usage_set, model_name, net_demand - forecast AS r
    FROM lines LEFT JOIN ${current_readings} USING (series_id, obs_date)
    LEFT JOIN ${dated_forecasts} USING (series_id, obs_date, model_name)
)
SELECT usage_set, model_name, count(*) AS n_days, count(r) AS n_scored,
    avg(greatest(0.8 * r, -0.2 * r)) AS pinball, avg((r <= 0)::INT) AS coverage
FROM errors GROUP BY ALL
