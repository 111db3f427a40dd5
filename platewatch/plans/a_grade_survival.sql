WITH days AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, min(grade) AS grade FROM inspections
  WHERE camis IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01' AND grade IN ('A', 'B', 'C')
  GROUP BY ALL
), firsts AS (
  SELECT camis, min(day) AS since FROM days WHERE grade = 'A' GROUP BY camis
), held AS (
  SELECT camis, coalesce(min(day) FILTER (WHERE grade <> 'A'), max(day)) - since AS days,
         count(*) FILTER (WHERE grade <> 'A') > 0 AS lost
  FROM days JOIN firsts USING (camis) WHERE day >= since GROUP BY camis, since
), placed AS (
  SELECT held.*, cuisine FROM held
  JOIN (SELECT camis, min(cuisine_description) AS cuisine FROM inspections GROUP BY camis) USING (camis)
), losses AS (
  SELECT l.cuisine, l.days, count(*) AS at_risk, count(*) FILTER (WHERE p.lost AND p.days = l.days) AS lost
  FROM (SELECT DISTINCT cuisine, days FROM placed WHERE lost) l
  JOIN placed p ON p.cuisine IS NOT DISTINCT FROM l.cuisine AND p.days >= l.days
  GROUP BY ALL
)
SELECT cuisine AS cuisine_description, CAST(days AS INTEGER) AS days, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY cuisine ORDER BY days) AS still_a
FROM losses
