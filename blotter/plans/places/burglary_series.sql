WITH RECURSIVE links AS MATERIALIZED (SELECT dr_no, other_dr_no FROM close_burglaries WHERE share_code),
reached AS (
    SELECT dr_no AS origin, dr_no FROM links
    UNION SELECT origin, other_dr_no FROM reached JOIN links USING (dr_no))
SELECT origin AS dr_no, min(reached.dr_no) AS series_id, count(*) OVER (PARTITION BY series_id) AS series_size
FROM reached GROUP BY origin
