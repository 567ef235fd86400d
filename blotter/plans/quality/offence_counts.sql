WITH counts AS (
    SELECT upper(crm_cd_desc) AS offence, count(*) FILTER (extract_name = 'incidents_2010s') AS earlier_rows,
        count(*) FILTER (extract_name = 'incidents_2020s') AS later_rows, count(*) AS total_rows
    FROM listings GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total_rows DESC, offence NULLS LAST)::INTEGER AS position, *,
    100 * total_rows / sum(total_rows) OVER () AS share
FROM counts
