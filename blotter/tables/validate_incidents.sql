SELECT extract_name, dr_no,
    concat_ws(',',
        CASE WHEN occurred_at IS NULL THEN 'date' END,
        CASE WHEN coalesce(area_name, '') = '' THEN 'area' END,
        CASE WHEN coalesce(crm_cd_desc, '') = '' THEN 'offence' END,
        CASE WHEN vict_age IS NOT NULL AND coalesce(age, -1) < 0 THEN 'age' END,
        CASE WHEN NOT closed AND coalesce(status_desc, '') NOT IN ('Invest Cont', 'UNK') THEN 'status' END,
        CASE WHEN NOT located THEN 'point' END) AS failed_rules
FROM parsed WHERE failed_rules <> ''
