WITH marked AS (
    SELECT *, status_desc IS DISTINCT FROM lag(status_desc) OVER in_order AS opens
    FROM updates WINDOW in_order AS (PARTITION BY dr_no ORDER BY changed_at, update_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dr_no ORDER BY changed_at, update_id)::INTEGER AS period_no
    FROM marked)
SELECT dr_no, period_no, status_desc, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY dr_no ORDER BY period_no) AS valid_to, count(*) AS updates
FROM numbered GROUP BY dr_no, period_no, status_desc
