SELECT violation_code, count(DISTINCT violation_description) AS variants,
       list_sort(list(DISTINCT violation_description)) AS descriptions
FROM inspections
WHERE violation_code IS NOT NULL AND violation_description IS NOT NULL
GROUP BY violation_code HAVING count(DISTINCT violation_description) > 1
