WITH levels AS (
    SELECT 'year_area' AS level, * FROM area_years
    UNION ALL SELECT 'year', * REPLACE (NULL AS area_name) FROM area_years
    UNION ALL SELECT 'area', * REPLACE (NULL AS year) FROM area_years
    UNION ALL SELECT 'all', * REPLACE (NULL AS year, NULL AS area_name) FROM area_years)
SELECT level, year, area_name, sum(total_cases)::BIGINT AS total_cases, sum(closed_cases)::BIGINT AS closed_cases,
    100 * sum(closed_cases) / sum(total_cases) AS close_rate
FROM levels GROUP BY ALL
