WITH division_years AS (
    SELECT upper(area_name) AS division, year, count(DISTINCT dr_no) AS reports
    FROM parsed WHERE year IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL)
SELECT division, year, reports, count(station_id) AS stations,
    reports / nullif(count(station_id), 0) AS reports_per_station
FROM division_years LEFT JOIN sites USING (division) GROUP BY division, year, reports
