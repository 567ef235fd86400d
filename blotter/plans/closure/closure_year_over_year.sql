SELECT a.year, a.area_name, a.total_cases, a.close_rate,
    100 * (a.total_cases - b.total_cases) / b.total_cases AS case_growth, a.close_rate - b.close_rate AS rate_change
FROM area_years a LEFT JOIN area_years b ON b.area_name = a.area_name AND b.year = a.year - 1
