-- uses: latest_grade
SELECT * FROM latest_grade
