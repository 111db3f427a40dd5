SELECT *, count(*) AS copies FROM inspections GROUP BY ALL HAVING count(*) >= 2
