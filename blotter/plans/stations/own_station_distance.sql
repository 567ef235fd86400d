WITH reports AS (
    SELECT dr_no, upper(area_name) AS division, latitude, longitude FROM parsed WHERE latitude <> 0 AND longitude <> 0
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name NULLS LAST, latitude, longitude) = 1)
SELECT dr_no, division, station_id, metres AS distance_m
FROM reports JOIN site_distances USING (division, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY metres NULLS LAST, station_id) = 1
