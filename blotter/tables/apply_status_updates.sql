SELECT dr_no, status_desc, closed, update_id, changed_at
FROM (FROM parsed UNION ALL BY NAME FROM updates SEMI JOIN listings USING (dr_no))
QUALIFY row_number() OVER (
    PARTITION BY dr_no ORDER BY changed_at DESC NULLS LAST, update_id DESC, extract_name DESC, status_desc NULLS LAST
) = 1
