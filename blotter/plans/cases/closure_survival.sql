WITH filed AS (
    SELECT dr_no, area_name, reported_at::DATE AS filed_on FROM parsed
    WHERE filed_on IS NOT NULL AND area_name IS NOT NULL AND dr_no IN (SELECT dr_no FROM status_updates)
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY filed_on, area_name) = 1),
durations AS (
    SELECT area_name, filed_on, (
        SELECT min(changed_at::DATE) FROM updates WHERE dr_no = filed.dr_no AND closed AND changed_at >= filed_on
    ) - filed_on AS duration
    FROM filed),
cases AS (
    SELECT *, coalesce(duration, greatest((SELECT max(changed_at::DATE) FROM status_updates) - filed_on, 0)) AS watched
    FROM durations),
hazards AS (
    SELECT area_name, d.duration, count(*) FILTER (cases.duration = d.duration) / count(*) AS hazard
    FROM (SELECT DISTINCT area_name, duration FROM cases) d JOIN cases USING (area_name)
    WHERE watched >= d.duration GROUP BY ALL)
SELECT a.*, h.days,
    100 * coalesce((SELECT product(1 - hazard) FROM hazards WHERE area_name = a.area_name AND duration <= h.days), 1)
        AS open_percent
FROM (SELECT area_name, count(*) AS tracked_cases FROM cases GROUP BY ALL) a, unnest([7, 30, 90, 365]) h(days)
