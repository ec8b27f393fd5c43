WITH design AS (
    SELECT series_id, obs_date, obs_date > DATE '2022-09-01' AS is_future, net_demand AS target,
        load_1, load_7, temp_k, temp_s95, temp_s99, temp_s95_min, temp_s95_max, temp_s99_min, temp_s99_max,
        wind, wind_weighted_ratio, nebulosity, nebulosity_weighted_ratio, bh_before, bh, bh_after, year_scaled,
        dls, summer_break, christmas_break, holiday, holiday_zone_a, holiday_zone_b, holiday_zone_c,
        solar_power_1, solar_power_7, wind_power_1, wind_power_7, net_demand_1, net_demand_7, net_demand_1_trend,
        x_dayofyear, y_dayofyear, x_dayofweek, y_dayofweek, monday_friday, flag_temp,
        government_response_index, containment_health_index,
        row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS time_idx,
        weekdays = 0 AS weekdays_0, weekdays = 1 AS weekdays_1, weekdays = 2 AS weekdays_2, weekdays = 3 AS weekdays_3,
        weekdays = 4 AS weekdays_4, weekdays = 5 AS weekdays_5, weekdays = 6 AS weekdays_6,
        coalesce(bh_holiday = 0, false) AS bh_holiday_0, coalesce(bh_holiday = 1, false) AS bh_holiday_1,
        coalesce(bh_holiday = 10, false) AS bh_holiday_10, coalesce(bh_holiday = 11, false) AS bh_holiday_11
    FROM ${scaled_target}
)
SELECT series_id, obs_date, is_future, COLUMNS(* EXCLUDE (series_id, obs_date, is_future))::DOUBLE FROM design
