-- uses: latest_grade, cuisine_violation_ranks
SELECT * FROM cuisine_violation_ranks WHERE "rank" <= 5
