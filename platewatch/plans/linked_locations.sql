-- Restaurants linked by a shared 10-digit phone or complete address, closed transitively.
WITH RECURSIVE keys AS (
  SELECT DISTINCT camis, 'phone|' || phone AS k FROM inspections
  WHERE camis IS NOT NULL AND regexp_full_match(phone, '[0-9]{10}')
  UNION
  SELECT DISTINCT camis, 'address|' || length(building) || ':' || building || length(street) || ':' || street
         || length(zipcode) || ':' || zipcode
  FROM inspections
  WHERE camis IS NOT NULL AND building IS NOT NULL AND street IS NOT NULL AND zipcode IS NOT NULL
), links AS (
  SELECT DISTINCT a.camis AS a, b.camis AS b FROM keys a JOIN keys b ON a.k = b.k
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), groups AS (
  SELECT a AS camis, min(b) AS group_id FROM reach GROUP BY a
)
SELECT camis, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM groups
QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
