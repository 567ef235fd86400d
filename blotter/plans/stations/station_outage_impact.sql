WITH choices AS (
    SELECT latitude, longitude, list(station_id ORDER BY metres, station_id) AS ids,
        list(metres / 1000 ORDER BY metres, station_id) AS km
    FROM site_distances WHERE located GROUP BY latitude, longitude),
served AS (
    SELECT ids[1] AS station_id, ids[2] AS fallback, km[1] AS own_km, km[2] - km[1] AS extra_km,
        count(ids[2]) OVER (PARTITION BY ids[1], ids[2]) AS same_fallback
    FROM parsed JOIN choices USING (latitude, longitude) WHERE located)
SELECT station_id, count(own_km) AS incident_rows, avg(own_km) AS mean_km, avg(extra_km) AS mean_extra_km,
    max(extra_km) AS max_extra_km, first(fallback ORDER BY same_fallback DESC, fallback) AS relief_station_id,
    coalesce(max(same_fallback), 0) AS relief_rows
FROM sites LEFT JOIN served USING (station_id) WHERE located GROUP BY station_id
