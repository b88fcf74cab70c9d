SELECT CAST(date_key // 10000 AS INTEGER) AS year,
       CAST(((date_key // 100) % 100 + 2) // 3 AS INTEGER) AS quarter,
       count(*) AS fact_rows,
       count(DISTINCT facility_id) AS total_hospitals,
       CAST(CAST((CASE WHEN sum(decimal_score) < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(sum(decimal_score) * 100 AS HUGEINT)) + count(decimal_score))
                    // (2 * count(decimal_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
           AS avg_readmission_score
FROM fact_readm
WHERE decimal_score IS NOT NULL
  AND date_key BETWEEN 20200101 AND 20251231
GROUP BY 1, 2
ORDER BY 1, 2
