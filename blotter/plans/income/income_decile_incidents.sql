WITH deciles AS (
    SELECT zip_code, population,
        (10 * (row_number() OVER (ORDER BY income / size, zip_code) - 1) // count(*) OVER () + 1)::INTEGER AS decile
    FROM zones WHERE income / size * population IS NOT NULL),
counted AS (
    SELECT zip_code, decile, population, count(dr_no) AS cases, count(*) FILTER (closed) AS closed_cases
    FROM deciles LEFT JOIN zoned USING (zip_code) GROUP BY ALL)
SELECT decile, count(*) AS zones, sum(population)::BIGINT AS population, sum(cases)::BIGINT AS incident_rows,
    1000 * sum(cases) / sum(population) AS per_1000_residents,
    100 * sum(closed_cases) / nullif(sum(cases), 0) AS close_rate
FROM counted GROUP BY ALL
