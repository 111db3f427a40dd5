-- part: the non-null code with the most latest-grade rows
-- uses: latest_grade
SELECT violation_code FROM latest_grade WHERE violation_code IS NOT NULL
GROUP BY violation_code ORDER BY count(*) DESC, violation_code LIMIT 1
