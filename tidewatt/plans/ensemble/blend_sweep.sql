SELECT series_id, weight_step, count(*) AS n_days, avg(greatest(0.8 * r, -0.2 * r)) AS pinball
FROM ${blend_errors}
JOIN (SELECT series_id, min(obs_date) AS first_day FROM demand_history GROUP BY ALL) USING (series_id)
WHERE obs_date >= first_day + 366
GROUP BY ALL
