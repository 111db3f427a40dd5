SELECT CAST(year(d) AS INTEGER) AS inspection_year, grade, count(*) AS inspections
FROM (
  SELECT DISTINCT camis, CAST(inspection_date AS DATE) AS d, grade
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
    AND grade IN ('A', 'B', 'C', 'N', 'P', 'Z')
) GROUP BY ALL
