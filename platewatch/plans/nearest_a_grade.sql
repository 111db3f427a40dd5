-- uses: latest_grade, restaurant_grade_card
SELECT * FROM (
WITH positions AS (
  SELECT camis, min({'lat': lat, 'lon': lon}) AS p FROM (
    SELECT camis, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM latest_grade
    WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
  WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
  GROUP BY camis
), placed AS (
  SELECT camis, c.cuisine, g.grade, p.lat AS lat, p.lon AS lon
  FROM restaurant_grade_card g JOIN positions USING (camis)
  JOIN (SELECT camis, min(cuisine_description) AS cuisine FROM latest_grade GROUP BY camis) c USING (camis)
  WHERE c.cuisine IS NOT NULL
), pairs AS (
  SELECT a.camis, b.camis AS other,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
  FROM placed a JOIN placed b ON b.cuisine = a.cuisine AND b.grade = 'A'
  WHERE a.grade IS DISTINCT FROM 'A'
), best AS (
  SELECT camis, min({'d': distance, 'c': other}) AS b FROM pairs GROUP BY camis
)
SELECT p.camis, p.cuisine AS cuisine_description, p.grade, b.c AS nearest_camis, b.d AS distance_m
FROM placed p LEFT JOIN best USING (camis)
WHERE p.grade IS DISTINCT FROM 'A'
)
