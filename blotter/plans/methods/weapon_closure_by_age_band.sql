SELECT age_group, len(weapons) > 0 AS armed, count(*) AS total_cases, count(*) FILTER (closed) AS closed_cases,
    100 * closed_cases / total_cases AS close_rate
FROM with_weapons WHERE assault AND age IS NOT NULL GROUP BY 1, 2
