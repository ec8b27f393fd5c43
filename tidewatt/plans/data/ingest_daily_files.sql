SELECT file_id, line_no, series_id, obs_date,
    v['net_demand'] AS net_demand, v['load_mw'] AS load_mw, v['solar_power'] AS solar_power,
    v['wind_power'] AS wind_power, v['net_demand_1'] AS net_demand_1, v['net_demand_7'] AS net_demand_7,
    v['load_1'] AS load_1, v['load_7'] AS load_7, v['solar_power_1'] AS solar_power_1,
    v['solar_power_7'] AS solar_power_7, v['wind_power_1'] AS wind_power_1, v['wind_power_7'] AS wind_power_7,
    v['temp_k'] AS temp_k, v['temp_s95'] AS temp_s95, v['temp_s99'] AS temp_s99, v['temp_s95_min'] AS temp_s95_min,
    v['temp_s95_max'] AS temp_s95_max, v['temp_s99_min'] AS temp_s99_min, v['temp_s99_max'] AS temp_s99_max,
    v['wind'] AS wind, v['wind_weighted'] AS wind_weighted, v['nebulosity'] AS nebulosity,
    v['nebulosity_weighted'] AS nebulosity_weighted, v['toy'] AS toy, v['cal_year']::INT AS cal_year,
    v['cal_month']::INT AS cal_month, v['weekdays']::INT AS weekdays, v['bh_before']::INT AS bh_before,
    v['bh']::INT AS bh, v['bh_after']::INT AS bh_after, v['dls']::INT AS dls, v['summer_break']::INT AS summer_break,
    v['christmas_break']::INT AS christmas_break, v['holiday']::INT AS holiday,
    v['holiday_zone_a']::INT AS holiday_zone_a, v['holiday_zone_b']::INT AS holiday_zone_b,
    v['holiday_zone_c']::INT AS holiday_zone_c, v['bh_holiday']::INT AS bh_holiday
FROM ${good_daily_lines}
