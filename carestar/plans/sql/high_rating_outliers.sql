SELECT facility_id, facility_name, state, overall_rating,
       decimal_score AS readmission_score, compared_to_national
FROM fact_readm
WHERE overall_rating >= 4 AND lower(compared_to_national) LIKE '%worse%'
ORDER BY overall_rating DESC, readmission_score DESC NULLS LAST
