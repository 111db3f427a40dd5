-- uses: latest_grade
SELECT kind, count(DISTINCT camis) AS restaurants, count(*) AS "rows",
       count(*) / count(DISTINCT camis) AS rows_per_restaurant
FROM (
  SELECT l.camis,
         CASE WHEN c.dba IS NOT NULL THEN 'chain' ELSE 'independent' END AS kind
  FROM latest_grade l
  LEFT JOIN (SELECT dba FROM latest_grade WHERE dba IS NOT NULL GROUP BY dba
             HAVING count(DISTINCT camis) >= 2) c ON l.dba = c.dba
) GROUP BY kind
