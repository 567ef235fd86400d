WITH delays AS (
    SELECT upper(crm_cd_desc) AS offence, (reported_at::DATE - occurred_at::DATE)::INTEGER AS delay FROM parsed),
sorted AS (SELECT offence, count(*) AS n, list(delay ORDER BY delay) AS d FROM delays WHERE delay >= 0 GROUP BY ALL)
SELECT offence, n AS incident_rows, list_avg(d) AS mean_days, d[(50 * n + 99) // 100] AS median_days,
    d[(90 * n + 99) // 100] AS p90_days, d[(99 * n + 99) // 100] AS p99_days, d[n] AS max_days
FROM sorted
