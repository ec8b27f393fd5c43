SELECT DISTINCT series_id, obs_date, (q0 + additive + boosted) / 3 AS blend, net_demand AS target,
    greatest(0.8 * (target - blend), -0.2 * (target - blend)) AS loss
FROM preds_quantile JOIN preds_additive USING (series_id, obs_date) JOIN preds_boosted USING (series_id, obs_date)
LEFT JOIN demand_history USING (series_id, obs_date)
