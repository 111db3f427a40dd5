-- uses: latest_grade
SELECT camis, min(inspection_date) AS latest_date, count(*) AS rows_on_day
FROM latest_grade
GROUP BY camis
