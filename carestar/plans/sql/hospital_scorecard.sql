, r AS (
    SELECT facility_id, count(*) AS readmission_rows, count(decimal_score) AS n, sum(decimal_score) AS total,
           bool_or(coalesce(lower(compared_to_national) LIKE '%worse%', false)) AS any_worse
    FROM fact_readm GROUP BY facility_id
),
w AS (
    SELECT facility_id, count(*) AS wait_rows, count(integer_score) AS n, sum(integer_score) AS total
    FROM fact_wait GROUP BY facility_id
),
ids AS (SELECT facility_id FROM r UNION SELECT facility_id FROM w)
SELECT ids.facility_id, h.facility_name, h.overall_rating,
       coalesce(r.readmission_rows, 0) AS readmission_rows,
       CASE WHEN r.n > 0 THEN
           CAST(CAST((CASE WHEN r.total < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(r.total * 100 AS HUGEINT)) + r.n) // (2 * r.n)) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS avg_readmission_score,
       coalesce(w.wait_rows, 0) AS wait_rows,
       CASE WHEN w.n > 0 THEN
           CAST(CAST((CASE WHEN w.total < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(w.total * 100 AS HUGEINT)) + w.n) // (2 * w.n)) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) END AS avg_er_wait_time_minutes,
       coalesce(r.any_worse, false) AS any_worse
FROM ids
JOIN hosp h ON h.facility_id = ids.facility_id
LEFT JOIN r ON r.facility_id = ids.facility_id
LEFT JOIN w ON w.facility_id = ids.facility_id
