-- uses: latest_grade
SELECT * FROM (
  SELECT zipcode, violation_code, count(*) AS "count",
         CAST(rank() OVER (PARTITION BY zipcode ORDER BY count(*) DESC) AS INTEGER) AS "rank"
  FROM latest_grade GROUP BY zipcode, violation_code
) WHERE "rank" <= 5
