WITH cells AS (
    SELECT series_id, 'q' || unnest(range(7)) AS model_name,
        unnest([0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98])::DOUBLE AS quantile_level,
        net_demand - unnest([q0, q1, q2, q3, q4, q5, q6]) AS r,
        unnest([false, q1 < q0, q2 < q1, q3 < q2, q4 < q3, q5 < q4, q6 < q5]) AS crossed
    FROM (SELECT DISTINCT * FROM demand_history JOIN preds_quantile USING (series_id, obs_date))
), scores AS (
    SELECT series_id, model_name, quantile_level, count(r) AS n_scored,
        avg(greatest(quantile_level * r, (quantile_level - 1) * r)) AS pinball, avg((r <= 0)::INT) AS coverage,
        count(*) FILTER (crossed) AS n_crossed
    FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN count(pinball) OVER s = 7 THEN avg(pinball) OVER s END AS mean_pinball
FROM scores WINDOW s AS (PARTITION BY series_id)
