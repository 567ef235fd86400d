WITH reports AS (
    SELECT dr_no, upper(area_name) AS division, latitude, longitude
    FROM with_weapons WHERE len(weapons) > 0 AND latitude <> 0 AND longitude <> 0
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name NULLS LAST, latitude, longitude) = 1),
measured AS (
    SELECT dr_no, division, min(metres) / 1000 AS km
    FROM reports JOIN site_distances USING (division, latitude, longitude) GROUP BY ALL)
SELECT division, avg(km) AS average_distance_km, count(*) AS weapon_incidents FROM measured GROUP BY ALL
