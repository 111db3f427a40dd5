-- uses: latest_grade, cuisine_violation_ranks, violations_per_year, violations_per_season, top_violations_per_boro, chain_violations
-- A resumed or rerun refresh ends with the row counts of one clean refresh.
SELECT 'inspections' AS table_name, count(*) AS "rows" FROM inspections
UNION ALL SELECT 'latest_grade', count(*) FROM latest_grade
UNION ALL SELECT 'cuisine_violation_ranks', count(*) FROM cuisine_violation_ranks
UNION ALL SELECT 'violations_per_year', count(*) FROM violations_per_year
UNION ALL SELECT 'violations_per_season', count(*) FROM violations_per_season
UNION ALL SELECT 'top_violations_per_boro', count(*) FROM top_violations_per_boro
UNION ALL SELECT 'chain_violations', count(*) FROM chain_violations
