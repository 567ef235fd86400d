WITH RECURSIVE total AS (SELECT count(DISTINCT dr_no) AS n FROM report_codes),
held AS (
    SELECT dr_no, mo_code AS codes, mo_code AS last_code, 1 AS set_size FROM report_codes, total
    QUALIFY count(*) OVER (PARTITION BY mo_code) >= greatest(10, n / 1000)
    UNION ALL
    SELECT dr_no, codes || ' ' || mo_code, mo_code, set_size + 1
    FROM held JOIN report_codes USING (dr_no), total WHERE mo_code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, mo_code) >= greatest(10, n / 1000))
SELECT codes, set_size, count(*) AS reports, count(*) / n AS support FROM held, total GROUP BY codes, set_size, n
