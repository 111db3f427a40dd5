-- uses: latest_grade
SELECT camis, TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
       CASE grade WHEN 'A' THEN 'green' WHEN 'B' THEN 'orange' WHEN 'C' THEN 'red' ELSE 'gray' END AS marker_color,
       coalesce(dba, 'None') || '<br>Phone: ' || coalesce(phone, 'None') || '<br>Grade: ' || coalesce(grade, 'None') AS tooltip
FROM latest_grade
WHERE boro = 'Queens' AND cuisine_description = 'Pizza'
  AND regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
