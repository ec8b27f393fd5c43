WITH sorted AS (
    SELECT area_id, weekdays, count(*) AS n_values, list(net_demand ORDER BY net_demand) AS xs
    FROM (SELECT DISTINCT * FROM demand_history) WHERE net_demand IS NOT NULL GROUP BY ALL
), boxes AS (
    SELECT *, list_median(xs[1:(n_values + 1) // 2]) AS lower_hinge, list_median(xs[n_values // 2 + 1:]) AS upper_hinge,
        1.5 * (upper_hinge - lower_hinge) AS reach
    FROM sorted
), fenced AS (
    SELECT *, [x FOR x IN xs IF x BETWEEN lower_hinge - reach AND upper_hinge + reach] AS inside FROM boxes
)
SELECT area_id, weekdays, n_values, list_min(inside) AS lower_whisker, lower_hinge, list_median(xs) AS median,
    upper_hinge, list_max(inside) AS upper_whisker, n_values - len(inside) AS n_outliers
FROM fenced
