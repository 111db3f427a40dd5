SELECT boro, CAST(year(d) AS INTEGER) AS inspection_year, count(*) AS closures, count(DISTINCT camis) AS restaurants
FROM (
  SELECT DISTINCT boro, camis, CAST(inspection_date AS DATE) AS d
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
    AND lower(action) LIKE '%closed%'
) GROUP BY ALL
