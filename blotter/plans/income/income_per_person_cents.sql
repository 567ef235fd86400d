SELECT zip_code, printf('%.2f', income / size)::DOUBLE AS income_per_person
FROM incomes JOIN households USING (zip_code) WHERE zip_code <> '' AND income IS NOT NULL AND size <> 0
