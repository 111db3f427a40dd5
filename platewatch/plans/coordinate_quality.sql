SELECT boro,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN NOT (regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'unparseable'
            WHEN TRY_CAST(latitude AS DOUBLE) = 0 AND TRY_CAST(longitude AS DOUBLE) = 0 THEN 'zero'
            ELSE 'valid' END AS status,
       count(*) AS "rows"
FROM inspections GROUP BY ALL
