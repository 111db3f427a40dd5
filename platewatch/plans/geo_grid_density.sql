-- uses: latest_grade
SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell,
       count(DISTINCT camis) AS restaurants, count(*) AS "rows", avg(score) AS avg_score
FROM (
  SELECT camis, score, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM latest_grade
  WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
) WHERE NOT (lat = 0 AND lon = 0)
GROUP BY ALL
