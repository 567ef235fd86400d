SELECT age_group, count(*) AS victims FROM parsed WHERE assault AND vict_age IS NOT NULL GROUP BY ALL
