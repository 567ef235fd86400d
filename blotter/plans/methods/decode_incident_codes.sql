SELECT dr_no, position::INTEGER AS position, mo_code, description
FROM (SELECT dr_no, generate_subscripts(codes, 1) AS position, unnest(codes) AS mo_code FROM parsed)
JOIN dictionary USING (mo_code)
