SELECT boro, CAST(year(inspection_date) AS INTEGER) AS inspection_year, count(*) AS inspections,
       avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM (
  SELECT DISTINCT camis, boro, inspection_date, inspection_type, score
  FROM inspections
  WHERE camis IS NOT NULL AND score IS NOT NULL AND inspection_date IS NOT NULL
    AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
) GROUP BY ALL
