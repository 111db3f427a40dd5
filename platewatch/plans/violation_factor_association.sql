-- uses: latest_grade
-- The textbook sum over every cell of the two-line table of each code, empty cells included.
SELECT * FROM (
WITH factors AS (
  SELECT 'cuisine' AS factor, cuisine_description AS value, violation_code FROM latest_grade
  UNION ALL SELECT 'boro', boro, violation_code FROM latest_grade
  UNION ALL SELECT 'season', CASE WHEN inspection_month IN (12, 1, 2) THEN 'Winter' WHEN inspection_month IN (3, 4, 5) THEN 'Spring'
                                  WHEN inspection_month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END, violation_code FROM latest_grade
), held AS (SELECT * FROM factors WHERE value IS NOT NULL AND violation_code IS NOT NULL
), columns_ AS (SELECT factor, value, count(*) AS c FROM held GROUP BY ALL
), sizes AS (SELECT factor, count(*) AS n, count(DISTINCT value) AS k FROM held GROUP BY ALL
), lines AS (SELECT factor, violation_code, count(*) AS r FROM held GROUP BY ALL
), hits AS (SELECT factor, value, violation_code, count(*) AS o FROM held GROUP BY ALL
), cells AS (
  SELECT factor, violation_code, r, n, k, c, coalesce(o, 0) AS o
  FROM lines l JOIN columns_ USING (factor) JOIN sizes USING (factor) LEFT JOIN hits USING (factor, value, violation_code)
), sums AS (
  SELECT factor, violation_code, r, n, k,
         CASE WHEN k > 1 AND r < n THEN sum(power(o - r * c / n, 2) / (r * c / n)
                                            + power(c - o - (n - r) * c / n, 2) / nullif((n - r) * c / n, 0)) END AS chi_square
  FROM cells GROUP BY factor, violation_code, r, n, k
)
SELECT factor, violation_code, r AS rows, chi_square, CAST(k - 1 AS INTEGER) AS degrees, sqrt(chi_square / n) AS cramers_v
FROM sums
)
