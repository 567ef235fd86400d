WITH rates AS (
    SELECT year, area_name, count(*) FILTER (closed) / count(*) * 100 AS close_rate
    FROM parsed WHERE year IS NOT NULL GROUP BY ALL HAVING close_rate > 0)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY close_rate DESC, area_name NULLS LAST)::INTEGER AS rank,
    area_name, close_rate
FROM rates QUALIFY rank <= 3
