SELECT series_id, line_no, additive AS net_demand
FROM submission_template
LEFT JOIN (SELECT series_id, line_no, min(obs_date) AS obs_date FROM demand_future GROUP BY ALL)
    USING (series_id, line_no)
LEFT JOIN (SELECT DISTINCT * FROM preds_additive) USING (series_id, obs_date)
