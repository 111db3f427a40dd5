SELECT boro, CAST(date_trunc('month', inspection_date) AS DATE) AS month,
       count(DISTINCT (camis, CAST(inspection_date AS DATE))) AS inspections,
       count(violation_code) AS violations
FROM inspections
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
GROUP BY ALL
