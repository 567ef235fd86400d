WITH rates AS (
    SELECT * REPLACE (round((closed_cases / total_cases * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS close_rate)
    FROM area_years)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY close_rate DESC, area_name)::INTEGER AS rank
FROM rates QUALIFY rank <= 3
