-- uses: latest_grade, chain_violations
SELECT violation_code, "DistinctCount", "TotalLocations" FROM chain_violations
WHERE dba = (SELECT dba FROM chain_violations ORDER BY "TotalLocations" DESC, dba LIMIT 1)
