WITH counts AS (
    SELECT area_name, mo_code, count(DISTINCT dr_no) AS reports
    FROM (SELECT dr_no, area_name, unnest(codes) AS mo_code FROM parsed WHERE area_name IS NOT NULL) GROUP BY ALL)
SELECT area_name, row_number() OVER (PARTITION BY area_name ORDER BY reports DESC, mo_code)::INTEGER AS rank, mo_code,
    (SELECT min(description) FROM dictionary WHERE mo_code = counts.mo_code) AS description, reports
FROM counts QUALIFY rank <= 5
