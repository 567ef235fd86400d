SELECT *, (SELECT count(*) FROM parsed
           WHERE extract_name = 'incidents_2020s' AND year = a.year AND area_name = a.area_name) AS added_cases
FROM area_years a
