WITH graded AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, min(grade) AS grade
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    AND grade IN ('A', 'B', 'C', 'P', 'Z')
    AND (inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection',
                             'Cycle Inspection / Reopening Inspection', 'Pre-permit (Operational) / Reopening Inspection')
         OR (inspection_type IN ('Cycle Inspection / Initial Inspection', 'Pre-permit (Operational) / Initial Inspection')
             AND score <= 13))
  GROUP BY ALL
), rows AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, violation_code, critical_flag FROM inspections
  WHERE camis IS NOT NULL AND violation_code IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
), held AS (
  SELECT camis, day, (SELECT max({'day': g.day, 'grade': g.grade}) FROM graded g WHERE g.camis = d.camis AND g.day < d.day) AS g
  FROM (SELECT DISTINCT camis, day FROM rows) d
)
SELECT g.grade AS grade, violation_code, count(*) AS violations,
       count(*) FILTER (WHERE critical_flag = 'Critical') AS critical,
       count(DISTINCT camis) AS restaurants, avg(day - g.day) AS avg_days
FROM rows JOIN held USING (camis, day)
GROUP BY g.grade, violation_code
