SELECT area_name, count(*)::INTEGER AS year_count,
    list(struct_pack(year, total_cases, closed_cases) ORDER BY year) AS history
FROM area_years GROUP BY ALL
