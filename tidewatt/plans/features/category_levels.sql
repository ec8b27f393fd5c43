SELECT column_name, level_value,
    (row_number() OVER (PARTITION BY column_name ORDER BY level_value))::INT AS level_index,
    column_name || '_' || level_value AS indicator_name,
    count(*) FILTER (NOT is_future) AS n_history, count(*) FILTER (is_future) AS n_future
FROM ${distinct_days} UNPIVOT (level_value FOR column_name IN (weekdays, bh_holiday, cal_month))
GROUP BY column_name, level_value
