WITH traits AS (
    SELECT upper(crm_cd_desc) AS offence, upper(area_name) AS area, year, month(occurred_at)::INTEGER AS month,
        CASE WHEN age < 18 THEN 'children' WHEN age < 25 THEN 'young_adults' WHEN age < 65 THEN 'adults'
             WHEN age >= 65 THEN 'elderly' END AS age_band
    FROM parsed QUALIFY row_number() OVER (
        PARTITION BY dr_no ORDER BY extract_name DESC, date_rptd, date_occ, area_name, crm_cd_desc, mocodes, vict_age) = 1),
one AS (SELECT *, count(*) OVER (PARTITION BY offence, age_band, area, year, month) AS n1 FROM traits),
two AS (SELECT *, count(*) OVER (PARTITION BY offence, age_band, area, year) AS n2 FROM one WHERE n1 < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY offence, age_band, year) AS n3 FROM two WHERE n2 < 5),
four AS (SELECT *, count(*) OVER (PARTITION BY offence, year) AS n4 FROM three WHERE n3 < 5)
SELECT 1 AS level, offence, age_band, area, year, month, n1 AS reports FROM one WHERE n1 >= 5
UNION SELECT 2, offence, age_band, area, year, NULL, n2 FROM two WHERE n2 >= 5
UNION SELECT 3, offence, age_band, NULL, year, NULL, n3 FROM three WHERE n3 >= 5
UNION SELECT 4, offence, NULL, NULL, year, NULL, n4 FROM four WHERE n4 >= 5
