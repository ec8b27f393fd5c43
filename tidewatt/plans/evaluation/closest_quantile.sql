SELECT series_id, model_name, count(*) AS n_days, avg(forecast - additive) AS mean_gap,
    avg((forecast - additive) ** 2) AS mean_square_gap,
    row_number() OVER (PARTITION BY series_id ORDER BY mean_square_gap, model_name) = 1 AS is_closest
FROM (
    SELECT DISTINCT * FROM preds_additive JOIN preds_quantile USING (series_id, obs_date)
    WHERE obs_date > DATE '2022-09-01' AND additive + q0 + q1 + q2 + q3 + q4 + q5 + q6 IS NOT NULL
) UNPIVOT (forecast FOR model_name IN (q0, q1, q2, q3, q4, q5, q6))
GROUP BY series_id, model_name
