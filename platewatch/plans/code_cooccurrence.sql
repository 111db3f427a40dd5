WITH cited AS (
  SELECT DISTINCT camis, CAST(inspection_date AS DATE) AS day, violation_code FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
    AND violation_code IS NOT NULL
)
SELECT a.violation_code AS code_a, b.violation_code AS code_b, count(*) AS inspections
FROM cited a JOIN cited b ON a.camis = b.camis AND a.day = b.day AND a.violation_code < b.violation_code
GROUP BY ALL
