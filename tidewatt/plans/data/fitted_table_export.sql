SELECT DISTINCT history.* REPLACE (additive AS net_demand)
FROM demand_history history LEFT JOIN preds_additive USING (series_id, obs_date)
