WITH flags AS (
  SELECT
    camis IS NULL AS camis_null,
    inspection_date IS NULL AS inspection_date_null,
    CAST(inspection_date AS DATE) = DATE '1900-01-01' AS placeholder_date,
    boro IS NULL AS boro_null,
    boro NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') AS boro_unknown,
    latitude IS NULL OR longitude IS NULL AS coordinates_missing,
    latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT (regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
               AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS coordinates_unparseable,
    regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND TRY_CAST(latitude AS DOUBLE) = 0 AND TRY_CAST(longitude AS DOUBLE) = 0 AS coordinates_zero,
    grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z') AS grade_unknown,
    grade IN ('A', 'B', 'C') AND score IS NULL AS graded_without_score
  FROM inspections
)
SELECT rule, CAST("rows" AS BIGINT) AS "rows" FROM (
  SELECT 'camis_null' AS rule, count(*) FILTER (WHERE camis_null) AS "rows" FROM flags
  UNION ALL SELECT 'inspection_date_null', count(*) FILTER (WHERE inspection_date_null) FROM flags
  UNION ALL SELECT 'placeholder_date', count(*) FILTER (WHERE placeholder_date) FROM flags
  UNION ALL SELECT 'boro_null', count(*) FILTER (WHERE boro_null) FROM flags
  UNION ALL SELECT 'boro_unknown', count(*) FILTER (WHERE boro_unknown) FROM flags
  UNION ALL SELECT 'coordinates_missing', count(*) FILTER (WHERE coordinates_missing) FROM flags
  UNION ALL SELECT 'coordinates_unparseable', count(*) FILTER (WHERE coordinates_unparseable) FROM flags
  UNION ALL SELECT 'coordinates_zero', count(*) FILTER (WHERE coordinates_zero) FROM flags
  UNION ALL SELECT 'grade_unknown', count(*) FILTER (WHERE grade_unknown) FROM flags
  UNION ALL SELECT 'graded_without_score', count(*) FILTER (WHERE graded_without_score) FROM flags
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM inspections) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inspections))
)
