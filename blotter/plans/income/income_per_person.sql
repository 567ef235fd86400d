SELECT zip_code, round(income / nullif(size, 0)) AS income_per_person FROM incomes JOIN households USING (zip_code)
