SELECT min(ownership_type) AS ownership_type,
       count(DISTINCT facility_id) AS total_hospitals,
       CAST(CAST((CASE WHEN sum(decimal_score) < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(sum(decimal_score) * 100 AS HUGEINT)) + count(decimal_score))
                    // (2 * count(decimal_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
           AS avg_readmission_score,
       min(decimal_score) AS min_readmission_score,
       max(decimal_score) AS max_readmission_score
FROM fact_readm
WHERE decimal_score IS NOT NULL AND ownership_type IS NOT NULL
GROUP BY lower(rtrim(ownership_type))
ORDER BY avg_readmission_score ASC
