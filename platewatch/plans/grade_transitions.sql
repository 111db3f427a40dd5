SELECT from_grade, to_grade, count(*) AS transitions
FROM (
  SELECT lag(grade) OVER (PARTITION BY camis ORDER BY day) AS from_grade, grade AS to_grade
  FROM (
    SELECT camis, CAST(inspection_date AS DATE) AS day, min(grade) AS grade
    FROM inspections
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
      AND grade IN ('A', 'B', 'C')
    GROUP BY ALL
  )
) WHERE from_grade IS NOT NULL
GROUP BY ALL
