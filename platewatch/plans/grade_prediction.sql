-- Most frequent next letter grade per (grade, score band), backing off to grade, then overall (support >= 20 for the first two).
WITH days AS (
  SELECT camis, CAST(inspection_date AS DATE) AS day, min(grade) AS grade,
         CASE WHEN max(score) IS NULL THEN 'unknown' WHEN max(score) <= 13 THEN '0-13'
              WHEN max(score) <= 27 THEN '14-27' ELSE '28+' END AS band
  FROM inspections
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND CAST(inspection_date AS DATE) <> DATE '1900-01-01'
    AND grade IN ('A', 'B', 'C')
  GROUP BY camis, CAST(inspection_date AS DATE)
), pairs AS (
  SELECT *, lead(grade) OVER (PARTITION BY camis ORDER BY day) AS next_grade,
            lead(day) OVER (PARTITION BY camis ORDER BY day) AS next_day
  FROM days
), by_state AS (
  SELECT grade, band, next_grade, n / support AS p FROM (
    SELECT grade, band, next_grade, count(*) AS n, sum(count(*)) OVER (PARTITION BY grade, band) AS support,
           row_number() OVER (PARTITION BY grade, band ORDER BY count(*) DESC, next_grade) AS pick
    FROM pairs WHERE next_grade IS NOT NULL GROUP BY grade, band, next_grade)
  WHERE pick = 1 AND support >= 20
), by_grade AS (
  SELECT grade, next_grade, n / support AS p FROM (
    SELECT grade, next_grade, count(*) AS n, sum(count(*)) OVER (PARTITION BY grade) AS support,
           row_number() OVER (PARTITION BY grade ORDER BY count(*) DESC, next_grade) AS pick
    FROM pairs WHERE next_grade IS NOT NULL GROUP BY grade, next_grade)
  WHERE pick = 1 AND support >= 20
), overall AS (
  SELECT next_grade, n / support AS p FROM (
    SELECT next_grade, count(*) AS n, sum(count(*)) OVER () AS support,
           row_number() OVER (ORDER BY count(*) DESC, next_grade) AS pick
    FROM pairs WHERE next_grade IS NOT NULL GROUP BY next_grade)
  WHERE pick = 1
)
SELECT c.camis, c.day AS last_graded_day, c.grade AS last_grade, c.band AS score_band,
       coalesce(s.next_grade, g.next_grade, o.next_grade) AS predicted_grade,
       coalesce(s.p, g.p, o.p) AS probability
FROM pairs c
LEFT JOIN by_state s ON s.grade = c.grade AND s.band = c.band
LEFT JOIN by_grade g ON g.grade = c.grade
LEFT JOIN overall o ON true
WHERE c.next_day IS NULL
