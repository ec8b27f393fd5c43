WITH days AS (
    SELECT * FROM ${distinct_days}
    QUALIFY obs_date >= min(obs_date) FILTER (NOT is_future) OVER (PARTITION BY series_id) + 366
)
SELECT DISTINCT series_id, obs_date, area_id, is_future, net_demand AS target,
    forest, q0, q1, q2, q3, q4, q5, q6, additive, boosted
FROM days JOIN ${dated_forest} USING (series_id, obs_date) JOIN preds_quantile USING (series_id, obs_date)
JOIN preds_additive USING (series_id, obs_date) JOIN preds_boosted USING (series_id, obs_date)
