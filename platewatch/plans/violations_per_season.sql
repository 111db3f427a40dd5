-- uses: latest_grade
SELECT violation_code,
       CASE WHEN inspection_month IN (12, 1, 2) THEN 'Winter'
            WHEN inspection_month IN (3, 4, 5) THEN 'Spring'
            WHEN inspection_month IN (6, 7, 8) THEN 'Summer'
            WHEN inspection_month IN (9, 10, 11) THEN 'Autumn' END AS season,
       count(*) AS "count"
FROM latest_grade
GROUP BY ALL
