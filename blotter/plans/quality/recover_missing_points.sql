WITH addressed AS (
    SELECT dr_no, located, latitude, longitude, upper(trim(regexp_replace(area_name, ' +', ' ', 'g'), ' ')) AS area,
        upper(trim(regexp_replace(address, ' +', ' ', 'g'), ' ')) AS place
    FROM parsed WHERE area IS NOT NULL AND place <> ''),
votes AS (
    SELECT area, place, latitude AS lat, longitude AS lon, count(*) AS n FROM addressed WHERE located GROUP BY ALL),
winners AS (
    SELECT *, sum(n) OVER (PARTITION BY area, place)::BIGINT AS located_listings FROM votes
    QUALIFY row_number() OVER (PARTITION BY area, place ORDER BY n DESC, lat, lon) = 1)
SELECT DISTINCT dr_no, area, place, lat, lon, located_listings, 100 * n / located_listings AS agreement
FROM addressed JOIN winners USING (area, place) WHERE NOT located
