SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY sha256('audit:' || dr_no)) AS draw_no,
    count(*) OVER (PARTITION BY area_name) AS area_cases
FROM (SELECT dr_no, min(area_name) AS area_name FROM parsed WHERE closed AND area_name IS NOT NULL GROUP BY ALL)
QUALIFY draw_no <= ceil(area_cases / 50)
