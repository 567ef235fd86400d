WITH everything AS (
    SELECT dr_no, status_desc, greatest(occurred_at, reported_at) AS active_at, true AS listed FROM parsed
    UNION ALL SELECT dr_no, status_desc, changed_at, false FROM status_updates)
SELECT dr_no,
    coalesce(bool_or(status_desc IN ('Juv Arrest', 'Juv Other')) AND max(active_at) < DATE '2021-01-01', false) AS erased,
    if(erased, 0, count(*) FILTER (listed)) AS incident_rows, if(erased, 0, count(*) FILTER (NOT listed)) AS update_rows
FROM everything GROUP BY dr_no
