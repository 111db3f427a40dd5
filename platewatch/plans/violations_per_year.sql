-- uses: latest_grade
SELECT violation_code, inspection_year, count(*) AS "count"
FROM latest_grade
GROUP BY violation_code, inspection_year
