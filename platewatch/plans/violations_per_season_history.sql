SELECT violation_code,
       CASE WHEN month(inspection_date) IN (12, 1, 2) THEN 'Winter' WHEN month(inspection_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(inspection_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       count(*) AS "count"
FROM inspections
WHERE inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
GROUP BY ALL
