WITH gaps AS (
    SELECT DISTINCT series_id, obs_date, unnest(['boosted-additive', 'boosted-q0', 'q0-additive']) AS pair_name,
        unnest([boosted - additive, boosted - q0, q0 - additive]) ** 2 AS squared_gap
    FROM preds_additive JOIN preds_boosted USING (series_id, obs_date) JOIN preds_quantile USING (series_id, obs_date)
    WHERE obs_date > DATE '2022-09-01'
)
SELECT *, avg(squared_gap) OVER (PARTITION BY series_id, pair_name, year(obs_date), month(obs_date)) AS month_mean,
    CASE WHEN squared_gap IS NOT NULL
        THEN rank() OVER (PARTITION BY series_id, pair_name ORDER BY squared_gap DESC NULLS LAST) END::INT AS day_rank
FROM gaps
