SELECT series_id, obs_date, r AS residual,
    lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
    upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence,
    CASE WHEN r > upper_fence THEN 'under' ELSE 'over' END AS direction, weekdays, bh, temp_k
FROM ${additive_residuals} JOIN ${residual_box_stats} USING (series_id)
WHERE factor_name = 'all' AND (r < lower_fence OR r > upper_fence)
