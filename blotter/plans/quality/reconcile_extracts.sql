WITH repeated AS (
    SELECT dr_no, count(*) FILTER (extract_name = 'incidents_2010s') AS earlier_rows,
        count(*) FILTER (extract_name = 'incidents_2020s') AS later_rows
    FROM listings GROUP BY ALL HAVING count(*) > 1),
distinct_rows AS (SELECT DISTINCT * EXCLUDE extract_name FROM listings SEMI JOIN repeated USING (dr_no)),
differing AS (
    SELECT dr_no, column_name
    FROM distinct_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dr_no)))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1),
table_order AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE incidents_2010s))
SELECT *, (SELECT count(*) FROM distinct_rows WHERE dr_no = repeated.dr_no) AS versions,
    coalesce((SELECT string_agg(column_name, ',' ORDER BY place)
              FROM differing JOIN table_order USING (column_name)
              WHERE dr_no = repeated.dr_no), '') AS differing_columns
FROM repeated
