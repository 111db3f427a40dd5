-- uses: latest_grade
SELECT cuisine_description, violation_code, count(*) AS "count",
       CAST(rank() OVER (PARTITION BY cuisine_description ORDER BY count(*) DESC) AS INTEGER) AS "rank"
FROM latest_grade
GROUP BY cuisine_description, violation_code
