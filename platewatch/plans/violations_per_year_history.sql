SELECT violation_code, CAST(year(inspection_date) AS INTEGER) AS inspection_year, count(*) AS "count"
FROM inspections
WHERE inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
GROUP BY ALL
