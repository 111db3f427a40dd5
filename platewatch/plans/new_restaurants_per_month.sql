SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS new_restaurants
FROM (
  SELECT camis, min(CAST(inspection_date AS DATE)) AS first_day
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
  GROUP BY camis
) GROUP BY ALL
