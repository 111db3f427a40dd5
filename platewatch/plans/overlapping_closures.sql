WITH days AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, min(nta) AS nta,
         coalesce(bool_or(lower(action) LIKE '%closed%'), false) AS closes,
         coalesce(bool_or(lower(action) LIKE '%re-opened%'), false) AS opens
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
  GROUP BY ALL
), ends AS (
  SELECT c.camis, c.day, c.nta, min(o.day) AS reopened_on
  FROM days c LEFT JOIN days o ON o.camis = c.camis AND o.opens AND o.day > c.day
  WHERE c.closes GROUP BY ALL
), spans AS (
  SELECT camis, day AS closed_on, reopened_on, nta FROM ends e
  WHERE NOT EXISTS (SELECT 1 FROM ends b WHERE b.camis = e.camis AND b.day < e.day AND coalesce(b.reopened_on > e.day, true))
    AND nta IS NOT NULL
)
SELECT a.camis, a.closed_on, a.reopened_on, a.nta, count(DISTINCT b.camis) AS others
FROM spans a LEFT JOIN spans b ON b.nta = a.nta AND b.camis <> a.camis
  AND coalesce(b.closed_on < a.reopened_on, true) AND coalesce(a.closed_on < b.reopened_on, true)
GROUP BY ALL
