-- uses: latest_grade, top_violations_per_boro
SELECT * FROM top_violations_per_boro
