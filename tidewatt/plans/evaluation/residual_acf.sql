WITH centred AS (
    SELECT series_id, obs_date, r - avg(r) OVER (PARTITION BY series_id) AS d FROM ${additive_residuals}
), lags AS (
    SELECT series_id, CASE WHEN min(d) < max(d) THEN sum(d * d) END AS squares,
        unnest(range(1, least(count(*) - 1, floor(10 * log10(count(*)))::BIGINT) + 1))::INT AS lag_days
    FROM centred GROUP BY series_id
)
SELECT lags.series_id, lag_days, count(b.d) AS n_pairs, coalesce(sum(a.d * b.d), 0) / squares AS autocorrelation
FROM lags JOIN centred a ON a.series_id = lags.series_id
LEFT JOIN centred b ON b.series_id = a.series_id AND b.obs_date = a.obs_date + lag_days
GROUP BY lags.series_id, lag_days, squares
