SELECT row_number() OVER (ORDER BY occurred_at NULLS LAST, dr_no) AS position, *
FROM (SELECT dr_no, min(occurred_at) AS occurred_at, count(*) AS listings FROM parsed GROUP BY ALL)
