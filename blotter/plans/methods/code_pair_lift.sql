WITH held AS (SELECT *, count(*) OVER (PARTITION BY mo_code) AS reports FROM report_codes)
SELECT a.mo_code AS code_a, b.mo_code AS code_b, count(*) AS together, a.reports AS reports_a, b.reports AS reports_b,
    (SELECT count(DISTINCT dr_no) FROM report_codes) * count(*) / (a.reports * b.reports) AS lift
FROM held a JOIN held b ON a.dr_no = b.dr_no AND a.mo_code < b.mo_code
GROUP BY a.mo_code, b.mo_code, a.reports, b.reports HAVING count(*) >= 5
