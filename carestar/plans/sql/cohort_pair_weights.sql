, r AS (
    SELECT facility_id,
           count(*) FILTER (WHERE lower(compared_to_national) LIKE '%worse%') AS worse_rows,
           count(*) FILTER (WHERE NOT lower(compared_to_national) LIKE '%worse%') AS other_rows
    FROM fact_readm WHERE compared_to_national IS NOT NULL GROUP BY facility_id
),
w AS (
    SELECT facility_id, count(*) AS wait_rows FROM fact_wait WHERE integer_score IS NOT NULL GROUP BY facility_id
)
SELECT r.facility_id, r.worse_rows, r.other_rows, w.wait_rows,
       (r.worse_rows + r.other_rows) * w.wait_rows AS pairs
FROM r JOIN w ON r.facility_id = w.facility_id
