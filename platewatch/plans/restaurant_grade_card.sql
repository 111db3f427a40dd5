-- uses: latest_grade
SELECT camis, min(inspection_date) AS latest_date, min(dba) AS dba, min(boro) AS boro,
       min(grade) FILTER (WHERE grade IN ('A', 'B', 'C', 'P', 'Z')) AS grade,
       max(score) AS score, count(violation_code) AS violations,
       count(*) FILTER (WHERE critical_flag = 'Critical') AS critical
FROM latest_grade GROUP BY camis
