WITH latest_listings AS (FROM parsed QUALIFY extract_name = max(extract_name) OVER (PARTITION BY dr_no)),
latest_entries AS (FROM updates QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT dr_no, extract_name, list(DISTINCT l.status_desc ORDER BY l.status_desc) AS listed_statuses,
    e.status_desc AS feed_status, update_id, changed_at,
    CASE WHEN bool_or(upper(trim(l.status_desc, ' ')) = upper(trim(e.status_desc, ' '))) THEN 'spelling'
         WHEN e.closed AND NOT bool_or(l.closed) THEN 'closed_in_feed'
         WHEN NOT e.closed AND bool_and(l.closed) THEN 'open_in_feed' ELSE 'other' END AS conflict
FROM latest_listings l JOIN latest_entries e USING (dr_no)
WHERE l.status_desc IS NOT NULL
GROUP BY dr_no, extract_name, e.status_desc, e.closed, update_id, changed_at
HAVING bool_and(l.status_desc <> e.status_desc)
