SELECT coalesce(lpad(year::VARCHAR, 4, '0'), 'unknown') AS export_year,
    nullif(COLUMNS(['dr_no', 'date_rptd', 'date_occ', 'area_name', 'crm_cd_desc', 'mocodes', 'vict_age', 'premis_desc',
                    'status_desc', 'address', 'lat', 'lon']), '')
FROM parsed
