WITH changes AS (
    FROM updates WINDOW in_order AS (PARTITION BY dr_no ORDER BY changed_at, update_id)
    QUALIFY status_desc IS DISTINCT FROM lag(status_desc) OVER in_order),
steps AS (
    SELECT lag(status_desc) OVER in_order AS from_status, status_desc AS to_status,
        (changed_at::DATE - lag(changed_at::DATE) OVER in_order)::INTEGER AS held,
        lag(closed) OVER in_order AND NOT closed AS reopens
    FROM changes WINDOW in_order AS (PARTITION BY dr_no ORDER BY changed_at, update_id))
SELECT from_status, to_status, count(*) AS transitions,
    list(held ORDER BY held)[(50 * count(*) + 99) // 100] AS median_days,
    list(held ORDER BY held)[(90 * count(*) + 99) // 100] AS p90_days, reopens
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
