WITH cut AS (
    SELECT *, regexp_replace(line, '^\x{FEFF}', '') AS unmarked, if(line_no = 1, unmarked, line) AS content,
        CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+')
             THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM incident_csv_lines),
headers AS (SELECT file_name, unmarked, [lower(trim(f, ' ')) FOR f IN fields] AS titles FROM cut WHERE line_no = 1),
judged AS (
    SELECT file_name, line_no, titles,
        CASE WHEN list_position(titles, 'dr_no') IS NULL THEN 'bad_header'
             WHEN line = '' THEN 'blank'
             WHEN cut.unmarked = headers.unmarked THEN 'repeated_header'
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN len(fields) <> len(titles) THEN 'field_count'
             WHEN fields[list_position(titles, 'dr_no')] IS NULL THEN 'no_report_number' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN fields END AS kept
    FROM cut LEFT JOIN headers USING (file_name) WHERE line_no > 1)
SELECT file_name, line_no, reject_reason,
    kept[list_position(titles, 'dr_no')] AS dr_no,
    kept[list_position(titles, 'date rptd')] AS date_rptd,
    kept[list_position(titles, 'date occ')] AS date_occ,
    kept[list_position(titles, 'area name')] AS area_name,
    kept[list_position(titles, 'crm cd desc')] AS crm_cd_desc,
    kept[list_position(titles, 'mocodes')] AS mocodes,
    kept[list_position(titles, 'vict age')] AS vict_age,
    kept[list_position(titles, 'premis desc')] AS premis_desc,
    kept[list_position(titles, 'status desc')] AS status_desc,
    kept[list_position(titles, 'address')] AS address,
    kept[list_position(titles, 'lat')] AS lat,
    kept[list_position(titles, 'lon')] AS lon
FROM judged
