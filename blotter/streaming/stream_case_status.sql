SELECT dr_no, arg_max(status_desc, (changed_at, update_id)) AS status_desc, max(changed_at) AS changed_at,
    arg_max(closed, (changed_at, update_id)) AS closed, bool_or(closed) AS ever_closed, count(*) AS updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM updates GROUP BY ALL
