SELECT camis, day,
       CAST(row_number() OVER (PARTITION BY camis ORDER BY day) AS INTEGER) AS seq,
       lag(day) OVER (PARTITION BY camis ORDER BY day) AS prev_day,
       CAST(day - lag(day) OVER (PARTITION BY camis ORDER BY day) AS INTEGER) AS gap_days,
       violations, max_score
FROM (
  SELECT camis, CAST(inspection_date AS DATE) AS day, count(violation_code) AS violations, max(score) AS max_score
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
  GROUP BY ALL
)
