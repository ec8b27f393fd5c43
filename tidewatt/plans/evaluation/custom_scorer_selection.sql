WITH errors AS (
    SELECT series_id, obs_date, model_name, net_demand - forecast AS r
    FROM (SELECT DISTINCT * FROM demand_history) JOIN ${dated_forecasts} USING (series_id, obs_date)
    QUALIFY count(r) OVER (PARTITION BY series_id, obs_date) = 9
), folds AS (
    SELECT series_id, model_name, count(*) AS n,
        avg(greatest(0.8 * r, -0.2 * r)) AS pinball, avg(r * r) AS mse, avg(abs(r)) AS mae
    FROM (SELECT *, ntile(3) OVER (PARTITION BY series_id, model_name ORDER BY obs_date) AS fold FROM errors)
    GROUP BY series_id, model_name, fold
), candidates AS (
    SELECT series_id, scorer_name, model_name, sum(n)::BIGINT AS n_days, avg(fold_score) AS score,
        min(score) OVER (PARTITION BY series_id, scorer_name) AS best_score
    FROM folds UNPIVOT (fold_score FOR scorer_name IN (pinball, mse, mae))
    GROUP BY series_id, scorer_name, model_name
)
SELECT series_id, scorer_name, n_days, min(model_name) AS best_model, best_score
FROM candidates WHERE n_days >= 3 AND score - best_score <= 1e-9 GROUP BY ALL
