WITH tied AS (
    SELECT series_id, weight_step AS step, avg(greatest(0.8 * r, -0.2 * r)) AS pinball
    FROM ${blend_errors} WHERE obs_date BETWEEN DATE '2021-09-02' AND DATE '2022-09-01'
    GROUP BY series_id, weight_step
    QUALIFY pinball - min(pinball) OVER (PARTITION BY series_id) <= 1e-9
), chosen AS (
    SELECT series_id, min(step) AS weight_step, arg_min(pinball, step) AS validation_pinball FROM tied GROUP BY ALL
)
SELECT DISTINCT series_id, obs_date, weight_step, validation_pinball,
    weight_step / 10 * additive + (1 - weight_step / 10) * boosted AS forecast
FROM preds_additive JOIN preds_boosted USING (series_id, obs_date) JOIN chosen USING (series_id)
WHERE obs_date > DATE '2022-09-01'
