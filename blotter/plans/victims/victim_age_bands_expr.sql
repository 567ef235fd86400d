SELECT CASE WHEN age > 18 THEN age_group ELSE 'Παιδιά' END AS age_group, count(*) AS victims
FROM parsed WHERE assault AND vict_age IS NOT NULL GROUP BY 1
