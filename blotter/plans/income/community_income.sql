SELECT community, count(*) AS zones, sum(population)::BIGINT AS population,
    sum(income / size * population) / sum(population) AS income_per_person,
    min(income / size) AS lowest, max(income / size) AS highest
FROM zones WHERE income / size * population IS NOT NULL GROUP BY ALL
