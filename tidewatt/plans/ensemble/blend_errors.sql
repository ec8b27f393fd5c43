-- The error r of every blend weight on every history day with a target and both forecasts.
SELECT *, net_demand - (weight_step / 10 * additive + (1 - weight_step / 10) * boosted) AS r
FROM (
    SELECT DISTINCT series_id, obs_date, net_demand, additive, boosted, unnest(range(11))::INT AS weight_step
    FROM demand_history JOIN preds_additive USING (series_id, obs_date) JOIN preds_boosted USING (series_id, obs_date)
)
WHERE r IS NOT NULL
