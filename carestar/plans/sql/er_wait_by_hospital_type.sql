SELECT min(hospital_type) AS hospital_type,
       count(DISTINCT facility_id) AS total_hospitals,
       CAST(CAST((CASE WHEN sum(integer_score) < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(sum(integer_score) * 100 AS HUGEINT)) + count(integer_score))
                    // (2 * count(integer_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2))
           AS avg_er_wait_time_minutes,
       max(integer_score) AS worst_er_wait_time
FROM fact_wait
WHERE integer_score IS NOT NULL
GROUP BY lower(rtrim(hospital_type))
ORDER BY avg_er_wait_time_minutes DESC
