WITH placed AS (
    SELECT dr_no, latitude AS lat, longitude AS lon, upper(trim(regexp_replace(area_name, ' +', ' ', 'g'), ' ')) AS area
    FROM parsed WHERE located AND area IS NOT NULL),
votes AS (
    SELECT lat, lon, area AS usual_area, sum(count(*)) OVER (PARTITION BY lat, lon)::BIGINT AS point_listings,
        100 * count(*) / point_listings AS agreement
    FROM placed GROUP BY lat, lon, area)
SELECT DISTINCT dr_no, lat, lon, area, usual_area, point_listings, agreement
FROM placed JOIN votes USING (lat, lon) WHERE area <> usual_area AND point_listings >= 5 AND agreement >= 80
