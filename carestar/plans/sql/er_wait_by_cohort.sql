, readmission_side AS (
    SELECT facility_id,
           CASE WHEN lower(compared_to_national) LIKE '%worse%' THEN 'Underperforming (Worse than National)'
                ELSE 'Standard / Better' END AS readmission_cohort
    FROM fact_readm WHERE compared_to_national IS NOT NULL
),
wait_side AS (
    SELECT facility_id, integer_score FROM fact_wait WHERE integer_score IS NOT NULL
)
SELECT readmission_cohort,
       count(DISTINCT r.facility_id) AS sample_size,
       CAST(CAST((CASE WHEN sum(integer_score) < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(sum(integer_score) * 100 AS HUGEINT)) + count(integer_score))
                    // (2 * count(integer_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2))
           AS avg_er_wait_time_minutes
FROM readmission_side r JOIN wait_side w ON r.facility_id = w.facility_id
GROUP BY readmission_cohort
ORDER BY avg_er_wait_time_minutes DESC
