WITH areas AS (
    SELECT upper(area_name) AS area, count(*) AS incident_rows, count(DISTINCT dr_no) AS reports
    FROM listings GROUP BY 1)
SELECT area,
    CASE WHEN EXISTS (FROM sites WHERE division = area) THEN 'no_coordinates'
         WHEN EXISTS (FROM sites WHERE trim(division, ' ') = trim(area, ' ')) THEN 'spacing'
         ELSE 'no_station' END AS reason,
    incident_rows, reports
FROM areas WHERE NOT EXISTS (FROM sites WHERE division = area AND latitude IS NOT NULL AND longitude IS NOT NULL)
