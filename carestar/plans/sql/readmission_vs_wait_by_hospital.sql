, r AS (
    SELECT facility_id, facility_name, count(compared_to_national) AS compared,
           count(*) FILTER (lower(compared_to_national) LIKE '%worse%') AS worse,
           count(decimal_score) AS n, sum(decimal_score) AS total
    FROM fact_readm GROUP BY ALL
),
w AS (SELECT facility_id, count(integer_score) AS n, sum(integer_score) AS total FROM fact_wait GROUP BY ALL)
SELECT r.facility_id, r.facility_name,
       CAST((2 * worse * 10000 + compared) // (2 * compared) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(5,4)) AS worse_share,
       CASE WHEN r.n > 0 THEN CAST((2 * CAST(r.total * 100 AS HUGEINT) + r.n) // (2 * r.n) AS DECIMAL(18,0))
                              * CAST(0.01 AS DECIMAL(3,2)) END AS avg_readmission_score,
       CAST((200 * CAST(w.total AS HUGEINT) + w.n) // (2 * w.n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
           AS avg_er_wait_time_minutes
FROM r JOIN w USING (facility_id)
WHERE compared > 0 AND w.n > 0
