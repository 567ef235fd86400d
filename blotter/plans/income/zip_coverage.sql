WITH i AS (SELECT zip_code, count(*) AS n, max(income) AS income FROM incomes GROUP BY ALL),
c AS (SELECT zip_code, count(*) AS n, max(size) AS size FROM households GROUP BY ALL)
SELECT coalesce(i.zip_code, c.zip_code) AS zip_code, coalesce(i.n, 0) AS income_rows, coalesce(c.n, 0) AS census_rows,
    CASE WHEN i.zip_code IS NULL AND c.zip_code IS NULL THEN 'no_key'
         WHEN i.n IS NULL THEN 'no_income'
         WHEN c.n IS NULL THEN 'no_census'
         WHEN i.n > 1 OR c.n > 1 THEN 'repeated'
         WHEN income IS NULL THEN 'bad_income'
         WHEN size IS NULL OR size = 0 THEN 'bad_size' END AS problem
FROM i FULL JOIN c ON i.zip_code IS NOT DISTINCT FROM c.zip_code WHERE problem IS NOT NULL
