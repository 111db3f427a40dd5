-- uses: latest_grade
SELECT violation_code, boro, "count", "rank" FROM (
  SELECT violation_code, boro, count(*) AS "count",
         CAST(rank() OVER (PARTITION BY boro ORDER BY count(*) DESC) AS INTEGER) AS "rank"
  FROM latest_grade
  GROUP BY violation_code, boro
) WHERE "rank" <= 5
