WITH counts AS (
    SELECT extract_name, column_name, value, count(*) AS n
    FROM listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_name))) GROUP BY ALL),
wanted AS (
    FROM unnest(['incidents_2010s', 'incidents_2020s']) e(extract_name),
        (SELECT column_name FROM (DESCRIBE incidents_2010s)))
SELECT extract_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empties,
    count(value) AS distinct_values, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM wanted LEFT JOIN counts USING (extract_name, column_name) GROUP BY ALL
