SELECT year, area_name,
    count(*) FILTER (age < 18) AS children,
    count(*) FILTER (age BETWEEN 18 AND 24) AS young_adults,
    count(*) FILTER (age BETWEEN 25 AND 64) AS adults,
    count(*) FILTER (age > 64) AS elderly,
    count(*) FILTER (age IS NULL) AS unknown_age,
    count(*) AS victims
FROM parsed WHERE assault AND year IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL
