-- uses: latest_grade
SELECT dba, boro, count(DISTINCT camis) AS locations
FROM latest_grade
WHERE dba IN (SELECT dba FROM latest_grade WHERE dba IS NOT NULL GROUP BY dba HAVING count(DISTINCT camis) >= 2)
GROUP BY dba, boro
