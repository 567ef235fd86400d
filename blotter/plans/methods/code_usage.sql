WITH defined AS (
    SELECT mo_code, min(description) AS description, count(*) AS n FROM dictionary WHERE mo_code <> '' GROUP BY ALL),
used AS (
    SELECT mo_code, count(*) AS n, count(DISTINCT dr_no) AS reports
    FROM (SELECT dr_no, unnest(codes) AS mo_code FROM parsed) GROUP BY ALL)
SELECT mo_code, description, coalesce(defined.n, 0) AS dictionary_lines, coalesce(used.n, 0) AS uses,
    coalesce(reports, 0) AS reports,
    CASE WHEN defined.n IS NULL THEN 'unknown' WHEN used.n IS NULL THEN 'unused' ELSE 'used' END AS usage
FROM defined FULL JOIN used USING (mo_code)
