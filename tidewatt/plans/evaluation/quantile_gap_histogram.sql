WITH gaps AS (
    SELECT area_id, model_name, forecast - additive AS d
    FROM (
        SELECT DISTINCT * FROM demand_future
        JOIN preds_additive USING (series_id, obs_date) JOIN preds_quantile USING (series_id, obs_date)
    ) UNPIVOT (forecast FOR model_name IN (q0, q1, q2, q3, q4, q5, q6))
    WHERE additive IS NOT NULL
), binned AS (
    SELECT *, min(d) OVER g AS lo, max(d) OVER g AS hi,
        CASE WHEN hi = lo THEN 1 ELSE least(50, 1 + floor(50 * (d - lo) / (hi - lo))) END AS bin_no
    FROM gaps WINDOW g AS (PARTITION BY area_id, model_name)
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin_no FROM (SELECT DISTINCT area_id, model_name, lo, hi FROM binned)
)
SELECT area_id, model_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_start,
    lo + bin_no * (hi - lo) / 50 AS bin_end, count(d) AS n_values
FROM bins LEFT JOIN binned USING (area_id, model_name, lo, hi, bin_no) GROUP BY ALL
