SELECT CAST(year(inspection_date) AS INTEGER) AS inspection_year, inspection_type,
       count(DISTINCT (camis, inspection_date)) AS inspections
FROM inspections
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
GROUP BY ALL
