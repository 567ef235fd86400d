WITH rates AS (
    SELECT * REPLACE (((20000 * closed_cases + total_cases) // (2 * total_cases)) / 100 AS close_rate) FROM area_years)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY close_rate DESC, area_name)::INTEGER AS rank
FROM rates QUALIFY rank <= 3
