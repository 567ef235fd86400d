WITH RECURSIVE dense AS (
    SELECT [floor(latitude * 500)::INTEGER, floor(longitude * 500)::INTEGER] AS cell, count(DISTINCT dr_no) AS weight
    FROM parsed WHERE located GROUP BY 1 QUALIFY weight * count(*) OVER () >= 2 * sum(weight) OVER ()),
touching AS (
    SELECT a.cell, b.cell AS neighbour FROM dense a, dense b
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
reached AS (
    SELECT cell AS origin, weight, cell FROM dense
    UNION SELECT origin, weight, neighbour FROM reached JOIN touching USING (cell))
SELECT region[1] AS cell_row, region[2] AS cell_col, count(*) AS cells, sum(weight)::BIGINT AS reports,
    max(weight) AS peak_reports
FROM (SELECT origin, weight, min(cell) AS region FROM reached GROUP BY ALL) GROUP BY ALL
