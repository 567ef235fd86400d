WITH files AS (
    SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines,
        regexp_replace(min(line) FILTER (line_no = 1), '^\x{FEFF}', '') AS head
    FROM incident_csv_lines GROUP BY ALL),
headers AS (
    SELECT *,
        CASE WHEN head <> '' AND regexp_full_match(head || ',', '(("([^"]|"")*"|[^",]*),)+')
             THEN [lower(trim(if(f LIKE '"%', f[2:-2], f), ' '))
                   FOR f IN regexp_extract_all(head || ',', '("([^"]|"")*"|[^",]*),', 1)] ELSE [] END AS titles,
        ['dr_no', 'date rptd', 'date occ', 'area name', 'crm cd desc', 'mocodes', 'vict age', 'premis desc',
         'status desc', 'address', 'lat', 'lon'] AS standard
    FROM files),
placed AS (SELECT *, [list_position(titles, t) FOR t IN standard IF t IN titles] AS places FROM headers)
SELECT file_name, data_lines,
    coalesce(array_to_string([replace(t, ' ', '_') FOR t IN standard IF t NOT IN titles], ','), '') AS missing_columns,
    len([t FOR t IN titles IF t NOT IN standard])::INTEGER AS unknown_titles,
    places <> list_sort(places) AS reordered, titles = standard AS safe_by_position
FROM placed
