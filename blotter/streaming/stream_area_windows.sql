SELECT area_name, date_trunc('week', occurred_at)::DATE - 7 * weeks_back::INTEGER AS window_start,
    count(*) AS incident_rows, count(*) FILTER (assault) AS assault_rows
FROM parsed, range(4) r(weeks_back)
WHERE extract_name = 'incidents_2020s' AND occurred_at IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL
