-- uses: latest_grade
SELECT cuisine_description, violation_code, n AS "count",
       (n / sum(n) OVER (PARTITION BY cuisine_description)) / (sum(n) OVER (PARTITION BY violation_code) / sum(n) OVER ()) AS lift
FROM (
  SELECT cuisine_description, violation_code, count(*) AS n
  FROM latest_grade WHERE cuisine_description IS NOT NULL AND violation_code IS NOT NULL
  GROUP BY ALL
)
