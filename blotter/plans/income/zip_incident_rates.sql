SELECT zip_code, population, count(DISTINCT dr_no) AS reports,
    1000 * count(DISTINCT dr_no) / population AS per_1000_residents, income / size AS income_per_person
FROM zones LEFT JOIN zoned USING (zip_code) WHERE population IS NOT NULL GROUP BY zip_code, population, income, size
