WITH nearest AS (
    SELECT latitude, longitude, station_id, metres FROM site_distances WHERE located
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY metres, station_id) = 1),
assigned AS (SELECT station_id, area_name, metres FROM parsed JOIN nearest USING (latitude, longitude) WHERE located)
SELECT station_id, division, count(metres) AS incident_rows,
    count(metres) FILTER ((upper(area_name) = division) IS NOT TRUE) AS foreign_rows, avg(metres) / 1000 AS mean_km
FROM sites LEFT JOIN assigned USING (station_id) WHERE located GROUP BY ALL
