WITH daily AS (
    SELECT area_name, occurred_at::DATE AS occurred_on, count(DISTINCT dr_no) AS reports
    FROM parsed WHERE occurred_at IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL)
SELECT a.*, coalesce(sum(b.reports), 0) / 28 AS baseline
FROM daily a LEFT JOIN daily b ON a.area_name = b.area_name AND a.occurred_on - b.occurred_on BETWEEN 1 AND 28
WHERE a.reports >= 3 AND a.occurred_on - (SELECT min(occurred_on) FROM daily) >= 28
GROUP BY a.area_name, a.occurred_on, a.reports HAVING 28 * a.reports > 3 * coalesce(sum(b.reports), 0)
