WITH c AS (
  SELECT CAST(year(inspection_date) AS INTEGER) AS inspection_year, violation_code, count(*) AS "count"
  FROM inspections
  WHERE inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
  GROUP BY 1, 2
), y AS (
  SELECT *, CAST(rank() OVER (PARTITION BY inspection_year ORDER BY "count" DESC) AS INTEGER) AS "rank" FROM c
)
SELECT a.inspection_year, a.violation_code, a."count", a."rank", b."rank" AS prev_rank
FROM y a LEFT JOIN y b
  ON b.inspection_year = a.inspection_year - 1 AND b.violation_code IS NOT DISTINCT FROM a.violation_code
