WITH scores AS (
    SELECT area_id, model_name, count(*) AS n_scored,
        avg(greatest(0.8 * (target - forecast), -0.2 * (target - forecast))) AS pinball
    FROM ${align_forecasts} UNPIVOT (forecast FOR model_name IN (forest, q0, q1, q2, q3, q4, q5, q6, additive, boosted))
    WHERE target IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, area_name, model_name, n_scored, pinball,
    (SELECT 1 + count(*) FROM scores rival WHERE rival.area_id = s.area_id AND s.pinball - rival.pinball > 1e-9)::INT
        AS loss_rank
FROM scores s LEFT JOIN grid_areas USING (area_id)
