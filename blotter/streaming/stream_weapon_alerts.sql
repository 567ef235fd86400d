SELECT DISTINCT dr_no, station_id, latitude AS lat, longitude AS lon, km AS distance_km
FROM near_own_station
WHERE extract_name = 'incidents_2020s' AND mocodes IN (SELECT mocodes FROM with_weapons WHERE len(weapons) > 0)
