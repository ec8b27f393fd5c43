WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN cal_year BETWEEN 2013 AND 2017 THEN 58 + 38 * (nebulosity - min(nebulosity) OVER y)
            / nullif(max(nebulosity) OVER y - min(nebulosity) OVER y, 0) ELSE nebulosity END AS nebulosity,
        CASE WHEN cal_year BETWEEN 2013 AND 2017 THEN 65 + 31 * (nebulosity_weighted - min(nebulosity_weighted) OVER y)
            / nullif(max(nebulosity_weighted) OVER y - min(nebulosity_weighted) OVER y, 0)
            ELSE nebulosity_weighted END AS nebulosity_weighted
        ),
        row_number() OVER w AS row_no,
        CASE WHEN count(net_demand_1) OVER w = 7 THEN avg(net_demand_1) OVER w END AS weekly
    FROM ${distinct_days}
    WINDOW y AS (PARTITION BY series_id, cal_year), w AS (PARTITION BY series_id ORDER BY obs_date ROWS 6 PRECEDING)
), derived AS (
    SELECT *, wind_weighted / nullif(wind, 0) AS wind_weighted_ratio,
        nebulosity_weighted / nullif(nebulosity, 0) AS nebulosity_weighted_ratio,
        CASE WHEN row_no < 7 THEN max(weekly) FILTER (row_no = 7) OVER s ELSE weekly END AS trend,
        (cal_year - min(cal_year) OVER s) / nullif(max(cal_year) OVER s - min(cal_year) OVER s, 0) AS year_scaled
    FROM repaired
    WINDOW s AS (PARTITION BY series_id)
), means AS (
    SELECT series_id, avg(COLUMNS('^(temp|wind|nebulosity|load|solar|trend)'))
    FROM derived WHERE NOT is_future GROUP BY ALL
), deviations AS (
    SELECT series_id, nullif(stddev_samp(COLUMNS('^(temp|wind|nebulosity|load|solar|trend)')), 0)
    FROM derived WHERE NOT is_future GROUP BY ALL
)
SELECT series_id, area_id, obs_date, net_demand, net_demand_1, net_demand_7,
    (d.load_1 - m.load_1) / s.load_1 AS load_1,
    (d.load_7 - m.load_1) / s.load_1 AS load_7,
    (d.solar_power_1 - m.solar_power_1) / s.solar_power_1 AS solar_power_1,
    (d.solar_power_7 - m.solar_power_1) / s.solar_power_1 AS solar_power_7,
    (d.wind_power_1 - m.wind_power_1) / s.wind_power_1 AS wind_power_1,
    (d.wind_power_7 - m.wind_power_1) / s.wind_power_1 AS wind_power_7,
    (d.temp_k - m.temp_k) / s.temp_k AS temp_k,
    (d.temp_s95 - m.temp_s95) / s.temp_s95 AS temp_s95,
    (d.temp_s99 - m.temp_s99) / s.temp_s99 AS temp_s99,
    (d.temp_s95_min - m.temp_s95_min) / s.temp_s95_min AS temp_s95_min,
    (d.temp_s95_max - m.temp_s95_max) / s.temp_s95_max AS temp_s95_max,
    (d.temp_s99_min - m.temp_s99_min) / s.temp_s99_min AS temp_s99_min,
    (d.temp_s99_max - m.temp_s99_max) / s.temp_s99_max AS temp_s99_max,
    (d.wind - m.wind) / s.wind AS wind,
    (d.wind_weighted_ratio - m.wind_weighted_ratio) / s.wind_weighted_ratio AS wind_weighted_ratio,
    (d.nebulosity - m.nebulosity) / s.nebulosity AS nebulosity,
    (d.nebulosity_weighted_ratio - m.nebulosity_weighted_ratio) / s.nebulosity_weighted_ratio
        AS nebulosity_weighted_ratio,
    toy, year_scaled, weekdays, bh_before, bh, bh_after, dls, summer_break, christmas_break,
    holiday, holiday_zone_a, holiday_zone_b, holiday_zone_c, bh_holiday,
    (d.trend - m.trend) / s.trend AS net_demand_1_trend,
    cos(2 * pi() * (dayofyear(obs_date) - 1) / 366) AS x_dayofyear,
    sin(2 * pi() * (dayofyear(obs_date) - 1) / 366) AS y_dayofyear,
    cos(2 * pi() * dayofweek(obs_date) / 7) AS x_dayofweek,
    sin(2 * pi() * dayofweek(obs_date) / 7) AS y_dayofweek,
    (weekdays IN (0, 4))::INT AS monday_friday, (d.temp_k <= 288.15)::INT AS flag_temp,
    government_response_index, containment_health_index
FROM derived d LEFT JOIN means m USING (series_id) LEFT JOIN deviations s USING (series_id)
LEFT JOIN policy_indices USING (obs_date)
