-- uses: latest_grade
SELECT c.dba, c.violation_code, c.n AS "DistinctCount", t.total AS "TotalLocations"
FROM (
  SELECT dba, violation_code, count(DISTINCT camis) AS n
  FROM latest_grade WHERE dba IS NOT NULL
  GROUP BY dba, violation_code
  HAVING count(DISTINCT camis) >= 2
) c
JOIN (
  SELECT dba, count(DISTINCT camis) AS total FROM latest_grade WHERE dba IS NOT NULL GROUP BY dba
) t ON c.dba = t.dba
