-- uses: latest_grade
SELECT violation_code, min(violation_description) AS violation_description
FROM latest_grade WHERE violation_code IS NOT NULL GROUP BY violation_code
