SELECT year, row_number() OVER (PARTITION BY year ORDER BY close_rate DESC, area_name)::INTEGER AS rank,
    area_name, total_cases, closed_cases, close_rate
FROM area_years QUALIFY rank <= 3
