WITH complete AS (SELECT age, size, ln(income) AS y FROM zones WHERE age + size + income IS NOT NULL),
size_effect AS (
    SELECT regr_slope(y, size - (SELECT regr_slope(size, age) FROM complete) * age) AS c FROM complete
    HAVING corr(age, size) ** 2 < 1 - 1e-12),
fit AS (
    SELECT regr_intercept(y - c * size, age) AS a, regr_slope(y - c * size, age) AS b, any_value(c) AS c
    FROM complete, size_effect)
SELECT zip_code, income IS NULL AS estimated, coalesce(income, exp(a + b * age + c * size)) AS household_income,
    household_income / size AS income_per_person
FROM zones, fit WHERE age + size IS NOT NULL
