SELECT dr_no, count(*) AS precursors, first(other_dr_no ORDER BY seconds_later, other_dr_no) AS previous_dr_no,
    min(seconds_later) AS seconds_since
FROM close_burglaries WHERE seconds_later > 0 GROUP BY ALL
