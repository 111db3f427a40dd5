-- uses: latest_grade
SELECT cuisine_description, count(*) AS "rows",
       count(*) FILTER (WHERE critical_flag = 'Critical') AS critical,
       count(*) FILTER (WHERE critical_flag = 'Critical') / count(*) AS critical_share
FROM latest_grade GROUP BY cuisine_description
