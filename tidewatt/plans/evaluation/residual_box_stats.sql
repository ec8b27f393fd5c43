WITH sorted AS (
    SELECT series_id, factor_name, factor_level, count(*) AS n_values, list(r ORDER BY r) AS xs
    FROM (
        SELECT series_id, r, unnest(['all', 'weekdays', 'bh']) AS factor_name, unnest([0, weekdays, bh]) AS factor_level
        FROM ${additive_residuals}
    )
    WHERE factor_level IS NOT NULL GROUP BY ALL
), boxes AS (
    SELECT *, list_median(xs[1:(n_values + 1) // 2]) AS lower_hinge, list_median(xs[n_values // 2 + 1:]) AS upper_hinge,
        1.5 * (upper_hinge - lower_hinge) AS reach
    FROM sorted
), fenced AS (
    SELECT *, [x FOR x IN xs IF x BETWEEN lower_hinge - reach AND upper_hinge + reach] AS inside FROM boxes
)
SELECT series_id, factor_name, factor_level, n_values, list_min(inside) AS lower_whisker, lower_hinge,
    list_median(xs) AS median, upper_hinge, list_max(inside) AS upper_whisker, n_values - len(inside) AS n_outliers
FROM fenced
