SELECT *, 100 * sum(closed_cases) OVER (PARTITION BY year) / sum(total_cases) OVER (PARTITION BY year) AS year_rate,
    row_number() OVER (PARTITION BY year ORDER BY close_rate DESC, area_name)::INTEGER AS rank
FROM area_years
