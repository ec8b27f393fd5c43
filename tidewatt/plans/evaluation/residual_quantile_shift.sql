WITH residuals AS (SELECT series_id, r, obs_date <= DATE '2021-09-01' AS is_training FROM ${additive_residuals}),
shifts AS (
    SELECT series_id, unnest([80, 95]) AS level_pct, count(*) AS n_train,
        avg(r) + unnest([0.8416212335729144, 1.6448536269514722]) * stddev_samp(r) AS shift
    FROM residuals WHERE is_training GROUP BY series_id HAVING count(*) > 1
)
SELECT series_id, level_pct, n_train, count(r) AS n_validation, shift,
    avg((r - shift) * (level_pct / 100 - (r < shift)::INT)) AS pinball, avg((r <= shift)::INT) AS coverage,
    avg(r * (level_pct / 100 - (r < 0)::INT)) AS unshifted_pinball
FROM shifts LEFT JOIN (SELECT * FROM residuals WHERE NOT is_training) USING (series_id)
GROUP BY ALL
