SELECT CAST(year(inspection_date) AS INTEGER) AS inspection_year,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 7 THEN '0-7' WHEN lag <= 30 THEN '8-30'
            WHEN lag <= 90 THEN '31-90' WHEN lag <= 365 THEN '91-365' ELSE 'over 365' END AS bucket,
       count(*) AS "rows"
FROM (
  SELECT inspection_date, CAST(record_date AS DATE) - CAST(inspection_date AS DATE) AS lag
  FROM inspections
  WHERE record_date IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
) GROUP BY ALL
