, per_hospital AS (
    SELECT r.facility_id, CAST(max(r.overall_rating) AS DOUBLE) AS rating,
           CAST(sum(decimal_score) * 100 AS DOUBLE) / count(decimal_score) / 100 AS readmission
    FROM resolved r LEFT JOIN fact_readm f USING (facility_id) GROUP BY 1
),
waits AS (
    SELECT facility_id, CAST(sum(integer_score) AS DOUBLE) / count(integer_score) AS wait FROM fact_wait GROUP BY 1
),
pairs AS (
    SELECT 'rating_vs_readmission' AS pair, rating AS x, readmission AS y FROM per_hospital
    UNION ALL SELECT 'rating_vs_wait', rating, wait FROM per_hospital JOIN waits USING (facility_id)
    UNION ALL SELECT 'readmission_vs_wait', readmission, wait FROM per_hospital JOIN waits USING (facility_id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY pair ORDER BY x) + (count(*) OVER (PARTITION BY pair, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY pair ORDER BY y) + (count(*) OVER (PARTITION BY pair, y) - 1) / 2 AS ry
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
)
SELECT pair, count(x) AS hospitals,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM (VALUES ('rating_vs_readmission'), ('rating_vs_wait'), ('readmission_vs_wait')) AS p(pair)
LEFT JOIN ranked USING (pair)
GROUP BY pair
