WITH days AS (
  SELECT DISTINCT camis, CAST(inspection_date AS DATE) AS day FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
), gaps AS (
  SELECT camis, day - lag(day) OVER (PARTITION BY camis ORDER BY day) AS gap FROM days
), boros AS (
  SELECT camis, min(boro) AS boro FROM inspections WHERE camis IS NOT NULL GROUP BY camis
)
SELECT b.boro, count(*) AS gaps, avg(g.gap) AS avg_gap_days, CAST(max(g.gap) AS INTEGER) AS max_gap_days
FROM gaps g JOIN boros b ON b.camis = g.camis
WHERE g.gap IS NOT NULL
GROUP BY b.boro
