-- The three dated forecast tables with one row per model, null forecasts included.
SELECT series_id, obs_date, 'additive' AS model_name, additive AS forecast FROM preds_additive
UNION SELECT series_id, obs_date, 'boosted', boosted FROM preds_boosted
UNION SELECT series_id, obs_date, model_name, forecast
FROM preds_quantile UNPIVOT INCLUDE NULLS (forecast FOR model_name IN (q0, q1, q2, q3, q4, q5, q6))
