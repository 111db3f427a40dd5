-- uses: latest_grade
SELECT * FROM (
  SELECT boro, cuisine_description, violation_code, count(*) AS "count",
         CAST(rank() OVER (PARTITION BY boro, cuisine_description ORDER BY count(*) DESC) AS INTEGER) AS "rank"
  FROM latest_grade GROUP BY boro, cuisine_description, violation_code
) WHERE "rank" <= 5
