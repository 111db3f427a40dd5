WITH rows AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, inspection_type, score, grade
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
), initial AS (
  SELECT camis, day, max(score) AS initial_score FROM rows
  WHERE inspection_type IN ('Cycle Inspection / Initial Inspection', 'Pre-permit (Operational) / Initial Inspection')
    AND score > 13
  GROUP BY ALL
), re AS (
  SELECT camis, day, max(score) AS s, min(grade) FILTER (WHERE grade IN ('A', 'B', 'C', 'P', 'Z')) AS g FROM rows
  WHERE inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection')
  GROUP BY ALL
), nxt AS (
  SELECT i.camis, i.day, min(r.day) AS re_day
  FROM initial i LEFT JOIN re r ON r.camis = i.camis AND r.day > i.day
  GROUP BY ALL
)
SELECT i.camis, i.day AS initial_day, i.initial_score, n.re_day AS reinspection_day,
       r.s AS reinspection_score, r.g AS reinspection_grade
FROM initial i JOIN nxt n ON n.camis = i.camis AND n.day = i.day
LEFT JOIN re r ON r.camis = i.camis AND r.day = n.re_day
