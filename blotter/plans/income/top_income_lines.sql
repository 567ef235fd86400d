WITH best AS (
    SELECT zip_code, round(max(income / size)) AS income_per_person
    FROM incomes JOIN households USING (zip_code) WHERE income > 0 AND size > 0 GROUP BY ALL)
SELECT row_number() OVER (ORDER BY income_per_person DESC, zip_code)::INTEGER AS position, *,
    'Zip Code ' || zip_code || ': $' || income_per_person::HUGEINT || ' per person' AS line
FROM best QUALIFY position <= 10
