SELECT age_group, count(*) AS victims FROM parsed WHERE assault AND age IS NOT NULL GROUP BY ALL
