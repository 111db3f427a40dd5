-- uses: latest_grade, violations_per_season, most_cited_code
SELECT season, "count" FROM violations_per_season
WHERE violation_code = (SELECT violation_code FROM most_cited_code)
