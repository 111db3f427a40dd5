-- uses: latest_grade, violations_per_year, most_cited_code
SELECT inspection_year, "count" FROM violations_per_year
WHERE violation_code = (SELECT violation_code FROM most_cited_code)
