-- uses: latest_grade
SELECT dba, count(DISTINCT camis) AS locations
FROM latest_grade WHERE dba IS NOT NULL
GROUP BY dba
