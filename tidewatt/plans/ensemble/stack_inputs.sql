WITH days AS (
    SELECT series_id, obs_date, net_demand, dayofyear(obs_date) AS doy,
        (obs_date - min(obs_date) FILTER (NOT is_future) OVER s - 366)::INT AS time_idx,
        (cal_year - min(cal_year) OVER s) / nullif(max(cal_year) OVER s - min(cal_year) OVER s, 0) AS year_scaled
    FROM ${distinct_days} WINDOW s AS (PARTITION BY series_id)
), kept AS (
    SELECT *, (doy - min(doy) OVER k) / nullif(max(doy) OVER k - min(doy) OVER k, 0) AS dayofyear_scaled,
        avg(net_demand) OVER k AS center, stddev_samp(net_demand) OVER k AS spread
    FROM days WHERE time_idx >= 0 WINDOW k AS (PARTITION BY series_id)
)
SELECT series_id, obs_date, is_future, (target - center) / nullif(spread, 0) AS target, dayofyear_scaled, year_scaled,
    time_idx, (q0 - center) / nullif(spread, 0) AS q0, (additive - center) / nullif(spread, 0) AS additive,
    center, spread
FROM ${align_forecasts} JOIN kept USING (series_id, obs_date)
