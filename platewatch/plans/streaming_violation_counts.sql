SELECT boro, violation_code, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS "count"
FROM inspections
WHERE inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
GROUP BY ALL
