SELECT series_id, model_name, count(*) AS n_days, count(r) AS n_scored, avg(r * r) AS mse, sqrt(mse) AS rmse,
    round_even(rmse, 0) AS rmse_rounded, avg(abs(r)) AS mae, avg(r) AS bias,
    CASE WHEN bool_and(r IS NOT NULL AND net_demand <> 0)
        THEN round_even(100 * avg(abs(r / nullif(net_demand, 0))), 2) END AS mape
FROM (
    SELECT DISTINCT series_id, obs_date, model_name, net_demand, net_demand - forecast AS r
    FROM demand_history JOIN ${dated_forecasts} USING (series_id, obs_date)
    WHERE model_name IN ('additive', 'boosted', 'q3')
)
GROUP BY series_id, model_name
