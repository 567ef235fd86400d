SELECT dr_no, area_name, latitude AS lat, longitude AS lon,
    array_to_string(list_sort(list_distinct(flatten(list(weapons) OVER (PARTITION BY dr_no)))), ' ') AS weapon_codes
FROM with_weapons WHERE len(weapons) > 0 AND latitude <> 0 AND longitude <> 0
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name NULLS LAST, latitude, longitude) = 1
