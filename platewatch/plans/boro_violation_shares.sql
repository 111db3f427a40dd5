-- uses: latest_grade, top_violations_per_boro
SELECT violation_code, "count", 100.0 * "count" / sum("count") OVER () AS share_pct,
       CAST((2000 * "count" + total) // (2 * total) // 10 AS VARCHAR) || '.'
         || CAST((2000 * "count" + total) // (2 * total) % 10 AS VARCHAR) || '%' AS share_label
FROM (SELECT *, sum("count") OVER () AS total FROM top_violations_per_boro WHERE boro = 'Queens')
