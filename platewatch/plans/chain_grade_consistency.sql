-- uses: latest_grade, restaurant_grade_card
SELECT dba, count(*) AS locations, count(*) FILTER (WHERE grade = 'A') AS a_locations,
       list_sort(list(DISTINCT grade) FILTER (WHERE grade IS NOT NULL)) AS grades
FROM restaurant_grade_card WHERE dba IS NOT NULL
GROUP BY dba HAVING count(*) >= 2
