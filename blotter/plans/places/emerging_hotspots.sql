WITH cells AS (
    SELECT date_trunc('month', occurred_at)::DATE AS month_start, floor(latitude * 100)::INTEGER AS cell_row,
        floor(longitude * 100)::INTEGER AS cell_col, count(DISTINCT dr_no) AS reports
    FROM parsed WHERE located AND occurred_at IS NOT NULL GROUP BY ALL),
months AS (
    SELECT m.month_start, count(*) AS cells_tested,
        sum(reports) FILTER (c.month_start = m.month_start) / sum(reports) AS share_now
    FROM (SELECT DISTINCT month_start FROM cells) m
    JOIN cells c ON date_diff('month', c.month_start, m.month_start) BETWEEN 0 AND 12
    WHERE m.month_start >= (SELECT min(month_start) FROM cells) + INTERVAL 12 MONTH GROUP BY ALL HAVING share_now < 1),
histories AS (
    SELECT a.*, coalesce(sum(b.reports), 0)::BIGINT AS history_reports
    FROM cells a LEFT JOIN cells b ON a.cell_row = b.cell_row AND a.cell_col = b.cell_col
        AND date_diff('month', b.month_start, a.month_start) BETWEEN 1 AND 12
    GROUP BY ALL)
SELECT histories.*, history_reports * share_now / (1 - share_now) AS expected_reports,
    reports * ln(reports / ((reports + history_reports) * share_now))
        + history_reports * ln(greatest(history_reports, 1) / ((reports + history_reports) * (1 - share_now))) AS score,
    cells_tested * exp(-score) AS p_value
FROM histories JOIN months USING (month_start) WHERE reports > expected_reports AND p_value <= 0.05
