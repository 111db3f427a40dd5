-- Every gradable row on each restaurant's latest day with an issued grade (join form).
SELECT g.*,
       CAST(year(g.inspection_date) AS INTEGER) AS inspection_year,
       CAST(month(g.inspection_date) AS INTEGER) AS inspection_month
FROM (
  SELECT * REPLACE (CAST(inspection_date AS DATE) AS inspection_date)
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    AND (inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection',
                             'Cycle Inspection / Reopening Inspection', 'Pre-permit (Operational) / Reopening Inspection')
         OR (inspection_type IN ('Cycle Inspection / Initial Inspection', 'Pre-permit (Operational) / Initial Inspection')
             AND score <= 13))
) g
JOIN (
  SELECT camis, max(CAST(inspection_date AS DATE)) AS latest
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    AND grade IN ('A', 'B', 'C', 'P', 'Z')
    AND (inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection',
                             'Cycle Inspection / Reopening Inspection', 'Pre-permit (Operational) / Reopening Inspection')
         OR (inspection_type IN ('Cycle Inspection / Initial Inspection', 'Pre-permit (Operational) / Initial Inspection')
             AND score <= 13))
  GROUP BY camis
) d ON g.camis = d.camis AND g.inspection_date = d.latest
