WITH offences AS (
    SELECT dr_no, count(*) FILTER (regexp_matches(lower(crm_cd_desc), 'scooter|café|\$1,200')) > 0 AS in_offence
    FROM listings GROUP BY ALL),
methods AS (
    SELECT dr_no, count(DISTINCT mo_code) AS n FROM report_codes JOIN dictionary USING (mo_code)
    WHERE regexp_matches(lower(description), 'scooter|café|\$1,200') GROUP BY ALL)
SELECT dr_no, in_offence, coalesce(n, 0) AS matching_codes
FROM offences LEFT JOIN methods USING (dr_no) WHERE in_offence OR n > 0
