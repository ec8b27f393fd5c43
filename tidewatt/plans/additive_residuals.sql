-- The distinct history days that have a residual r of the additive model.
SELECT DISTINCT history.*, net_demand - additive AS r
FROM demand_history history JOIN preds_additive USING (series_id, obs_date)
WHERE r IS NOT NULL
