WITH kept AS (
    SELECT * FROM updates
    JOIN (SELECT dr_no, min(area_name) AS area_name FROM listings GROUP BY ALL) USING (dr_no)
    WHERE area_name IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM kept),
states AS (
    SELECT area_name, dr_no, month_start,
        arg_max(closed, (changed_at, update_id)) FILTER (changed_at < month_start + INTERVAL 1 MONTH) AS closed
    FROM kept, calendar GROUP BY area_name, dr_no, month_start)
SELECT area_name, month_start, count(*) FILTER (NOT closed) AS open_cases, count(*) FILTER (closed) AS closed_cases
FROM states GROUP BY ALL
