SELECT row_number() OVER (ORDER BY facility_id NULLS FIRST, measure_id NULLS FIRST, compared_to_national NULLS FIRST,
                                   score NULLS FIRST, end_date NULLS FIRST) AS observation_id,
       facility_id, measure_id, compared_to_national, score, end_date
FROM ods_readm
