-- uses: latest_grade
SELECT cuisine_description, season, violation_code, count(*) AS "count",
       CAST(rank() OVER (PARTITION BY cuisine_description, season ORDER BY count(*) DESC) AS INTEGER) AS "rank"
FROM (
  SELECT *, CASE WHEN inspection_month IN (12, 1, 2) THEN 'Winter' WHEN inspection_month IN (3, 4, 5) THEN 'Spring'
                 WHEN inspection_month IN (6, 7, 8) THEN 'Summer' WHEN inspection_month IN (9, 10, 11) THEN 'Autumn'
            END AS season
  FROM latest_grade
) GROUP BY cuisine_description, season, violation_code
