-- uses: reinspection_outcomes
SELECT camis, initial_day, initial_score, CAST(initial_day + INTERVAL 90 DAY AS DATE) AS due_day,
       CAST(present - CAST(initial_day + INTERVAL 90 DAY AS DATE) AS INTEGER) AS days_overdue
FROM reinspection_outcomes, (
  SELECT max(CAST(inspection_date AS DATE)) AS present FROM inspections
  WHERE camis IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01')
WHERE reinspection_day IS NULL AND CAST(initial_day + INTERVAL 90 DAY AS DATE) < present
