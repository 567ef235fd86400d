WITH methods AS (
    SELECT dr_no, min(occurred_at) AS time, list_distinct(flatten(list(codes))) AS items
    FROM parsed GROUP BY ALL HAVING len(items) >= 6)
SELECT a.dr_no AS dr_no_a, b.dr_no AS dr_no_b,
    len(list_intersect(a.items, b.items)) / len(list_distinct(a.items || b.items)) AS similarity
FROM methods a JOIN methods b ON b.time BETWEEN a.time - INTERVAL 30 DAY AND a.time + INTERVAL 30 DAY
WHERE a.dr_no < b.dr_no AND similarity >= 0.8
