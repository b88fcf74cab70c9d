SELECT count(*) AS outlier_rows, count(DISTINCT facility_id) AS outlier_hospitals
FROM fact_readm
WHERE overall_rating >= 4 AND lower(compared_to_national) LIKE '%worse%'
