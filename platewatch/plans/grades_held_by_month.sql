-- The grade of each restaurant's last graded day up to every month's end, counted per month.
WITH days AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, min(grade) AS grade
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    AND grade IN ('A', 'B', 'C', 'P', 'Z')
    AND (inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection',
                             'Cycle Inspection / Reopening Inspection', 'Pre-permit (Operational) / Reopening Inspection')
         OR (inspection_type IN ('Cycle Inspection / Initial Inspection', 'Pre-permit (Operational) / Initial Inspection')
             AND score <= 13))
  GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM days
), held AS (
  SELECT month, camis, arg_max(grade, day) AS grade
  FROM months JOIN days ON day < month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT month, grade, count(*) AS restaurants, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM held GROUP BY month, grade
