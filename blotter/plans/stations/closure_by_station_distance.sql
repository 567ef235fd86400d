SELECT division, list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20] IF edge <= km]) AS from_km, count(*) AS total_cases,
    count(*) FILTER (closed) AS closed_cases, 100 * closed_cases / total_cases AS close_rate
FROM near_own_station GROUP BY 1, 2
