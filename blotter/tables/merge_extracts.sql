WITH earlier AS (SELECT dr_no, min(listing) AS least_row FROM incidents_2010s listing GROUP BY ALL),
later AS (SELECT dr_no, min(listing) AS least_row FROM incidents_2020s listing GROUP BY ALL)
SELECT unnest(coalesce(later.least_row, earlier.least_row)),
    CASE WHEN later.dr_no IS NULL THEN 'kept' WHEN earlier.dr_no IS NULL THEN 'inserted'
         WHEN earlier.least_row IS NOT DISTINCT FROM later.least_row THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM earlier FULL JOIN later ON earlier.dr_no = later.dr_no
