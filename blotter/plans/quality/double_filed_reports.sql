SELECT a.dr_no AS dr_no_a, b.dr_no AS dr_no_b,
    min(abs(date_diff('second', a.occurred_at, b.occurred_at))) AS seconds_apart
FROM parsed a JOIN parsed b
    ON a.latitude = b.latitude AND a.longitude = b.longitude AND upper(a.crm_cd_desc) = upper(b.crm_cd_desc)
    AND a.vict_age IS NOT DISTINCT FROM b.vict_age
WHERE a.located AND b.located AND a.dr_no < b.dr_no GROUP BY ALL HAVING seconds_apart <= 1800
