-- uses: latest_grade, restaurant_grade_card
SELECT boro, grade, count(*) AS restaurants,
       count(*) / sum(count(*)) OVER (PARTITION BY boro) AS share
FROM restaurant_grade_card GROUP BY boro, grade
