SELECT series_id, obs_date,
    CASE WHEN obs_date <= DATE '2021-09-01' THEN 'train' WHEN obs_date <= DATE '2022-09-01' THEN 'validation'
        ELSE 'test' END AS split_name,
    * EXCLUDE (series_id, area_id, obs_date, toy, x_dayofyear, y_dayofyear, x_dayofweek, y_dayofweek),
    (dayofyear(obs_date) - min(dayofyear(obs_date)) OVER s)
        / nullif(max(dayofyear(obs_date)) OVER s - min(dayofyear(obs_date)) OVER s, 0) AS dayofyear_scaled,
    strftime(obs_date, '%m') AS month_label, (weekdays >= 5)::INT AS weekend
FROM ${scaled_target}
WINDOW s AS (PARTITION BY series_id)
