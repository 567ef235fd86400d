SELECT extract_name, dr_no, occurred_at, year, reported_at::DATE AS reported_on, area_name, crm_cd_desc,
    age AS victim_age, closed, len(codes)::INTEGER AS code_count,
    CASE WHEN located THEN latitude END AS lat, CASE WHEN located THEN longitude END AS lon
FROM parsed
