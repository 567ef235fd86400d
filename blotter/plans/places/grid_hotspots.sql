WITH cells AS (
    SELECT year, floor(latitude * 100)::INTEGER AS cell_row, floor(longitude * 100)::INTEGER AS cell_col,
        count(DISTINCT dr_no) AS reports
    FROM parsed WHERE located AND year IS NOT NULL GROUP BY ALL),
neighbourhoods AS (
    SELECT a.*, sum(b.reports)::BIGINT AS nearby_reports
    FROM cells a JOIN cells b
        ON a.year = b.year AND abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
    GROUP BY ALL)
SELECT year,
    row_number() OVER (
        PARTITION BY year ORDER BY nearby_reports DESC, reports DESC, cell_row, cell_col)::INTEGER AS rank,
    cell_row, cell_col, reports, nearby_reports
FROM neighbourhoods QUALIFY rank <= 20
