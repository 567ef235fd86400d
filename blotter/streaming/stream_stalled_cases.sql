SELECT update_id, dr_no, status_desc, changed_at AS silent_since,
    lead(changed_at) OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) AS resumed_at
FROM updates
QUALIFY NOT closed AND coalesce(resumed_at, max(changed_at) OVER ()) > changed_at + INTERVAL 90 DAY
