SELECT series_id, obs_date,
    CASE WHEN count(net_demand_1) OVER w = 7 THEN list_avg(list_sort(list(net_demand_1) OVER w)[2:6]) END
        AS net_demand_1_trimmed,
    CASE WHEN count(load_1) OVER w = 7 THEN list_avg(list_sort(list(load_1) OVER w)[2:6]) END AS load_1_trimmed,
    CASE WHEN count(temp_k) OVER w = 7 THEN list_avg(list_sort(list(temp_k) OVER w)[2:6]) END AS temp_k_trimmed
FROM ${distinct_days}
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS 6 PRECEDING)
