WITH cases AS (
    SELECT area_name, closed, avg(closed::INTEGER) OVER (PARTITION BY upper(crm_cd_desc)) AS chance
    FROM parsed WHERE area_name IS NOT NULL)
SELECT area_name, count(*) AS total_cases, count(*) FILTER (closed) AS closed_cases,
    100 * closed_cases / total_cases AS close_rate, 100 * avg(chance) AS expected_rate,
    (closed_cases - fsum(chance)) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score
FROM cases GROUP BY area_name
