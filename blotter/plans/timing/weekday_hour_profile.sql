WITH kept AS (
    SELECT area_name, isodow(occurred_at) AS d, hour(occurred_at) AS h, dr_no
    FROM parsed WHERE occurred_at IS NOT NULL AND area_name IS NOT NULL),
week AS (FROM (SELECT DISTINCT area_name FROM kept), range(1, 8) days(d), range(24) hours(h))
SELECT area_name, d::INTEGER AS weekday, h::INTEGER AS hour_of_day, count(dr_no) AS incident_rows,
    100 * incident_rows / sum(incident_rows) OVER (PARTITION BY area_name) AS share
FROM week LEFT JOIN kept USING (area_name, d, h) GROUP BY area_name, d, h
