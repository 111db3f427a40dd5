WITH days AS (
  SELECT camis, day, row_number() OVER (PARTITION BY camis ORDER BY day) AS seq
  FROM (SELECT DISTINCT camis, CAST(inspection_date AS DATE) AS day FROM inspections
        WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01')
), cited AS (
  SELECT DISTINCT i.camis, i.violation_code, d.seq
  FROM inspections i JOIN days d ON d.camis = i.camis AND d.day = CAST(i.inspection_date AS DATE)
  WHERE i.violation_code IS NOT NULL
)
SELECT a.camis, a.violation_code, count(*) AS repeats
FROM cited a JOIN cited b ON b.camis = a.camis AND b.violation_code = a.violation_code AND b.seq = a.seq - 1
GROUP BY ALL
