WITH filed AS (
    SELECT dr_no, area_name, reported_at::DATE AS filed_on FROM parsed
    WHERE filed_on IS NOT NULL AND area_name IS NOT NULL AND dr_no IN (SELECT dr_no FROM status_updates)
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY filed_on, area_name) = 1),
durations AS (
    SELECT area_name, (
        SELECT min(changed_at::DATE) FROM updates WHERE dr_no = filed.dr_no AND closed AND changed_at >= filed_on
    ) - filed_on AS duration
    FROM filed)
SELECT area_name, count(*) AS tracked_cases, count(duration) AS closed_cases,
    count(*) FILTER (duration <= 30) AS closed_in_30_days, avg(duration) AS mean_days, median(duration) AS median_days
FROM durations GROUP BY ALL
