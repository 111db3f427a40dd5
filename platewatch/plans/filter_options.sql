-- uses: latest_grade, cuisine_violation_ranks, violations_per_year, top_violations_per_boro, chain_violations
SELECT DISTINCT control, value FROM (
  SELECT 'map_boro' AS control, boro AS value FROM latest_grade
  WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL
  SELECT 'map_cuisine', cuisine_description FROM latest_grade
  WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  UNION ALL SELECT 'ranking_cuisine', cuisine_description FROM cuisine_violation_ranks
  UNION ALL SELECT 'ranking_cuisine', 'All'
  UNION ALL SELECT 'trend_code', violation_code FROM violations_per_year
  UNION ALL SELECT 'share_boro', boro FROM top_violations_per_boro
  UNION ALL SELECT 'chain_dba', dba FROM chain_violations
  UNION ALL SELECT 'dictionary_code', violation_code FROM latest_grade WHERE violation_code IS NOT NULL
)
