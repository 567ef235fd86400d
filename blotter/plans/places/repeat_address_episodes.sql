WITH visits AS (
    SELECT dr_no, occurred_at, upper(trim(regexp_replace(area_name, ' +', ' ', 'g'), ' ')) AS area,
        upper(trim(regexp_replace(address, ' +', ' ', 'g'), ' ')) AS place
    FROM parsed WHERE occurred_at IS NOT NULL AND area IS NOT NULL AND place <> ''),
marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER in_order + INTERVAL 30 DAY AS opens
    FROM visits WINDOW in_order AS (PARTITION BY area, place ORDER BY occurred_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY area, place ORDER BY occurred_at) AS episode FROM marked)
SELECT area, place, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(DISTINCT dr_no) AS reports
FROM numbered GROUP BY area, place, episode HAVING reports >= 3
