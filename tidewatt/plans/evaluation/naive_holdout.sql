WITH days AS (
    SELECT series_id, obs_date, net_demand, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS back
    FROM (SELECT DISTINCT * FROM demand_history)
), known AS (
    SELECT series_id, arg_max(net_demand, obs_date) FILTER (net_demand IS NOT NULL) AS forecast
    FROM days WHERE back > 2 GROUP BY ALL
)
SELECT series_id, obs_date, (3 - back)::INT AS step_no, net_demand AS actual, forecast,
    abs(actual - forecast) AS abs_error, avg(abs_error) OVER (PARTITION BY series_id) AS series_mae
FROM days JOIN known USING (series_id) WHERE back <= 2
