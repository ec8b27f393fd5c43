SELECT area_id, date_trunc('month', obs_date)::DATE AS month_start, model_name, count(*) AS n_days,
    avg(greatest(0.8 * r, -0.2 * r)) AS pinball, sqrt(avg(r * r)) AS rmse, avg(r) AS bias
FROM (
    SELECT DISTINCT series_id, obs_date, area_id, model_name, net_demand - forecast AS r
    FROM demand_future JOIN ${current_readings} USING (series_id, obs_date)
    JOIN ${dated_forecasts} USING (series_id, obs_date)
    WHERE model_name IN ('additive', 'boosted', 'q0') AND r IS NOT NULL
)
GROUP BY ALL
