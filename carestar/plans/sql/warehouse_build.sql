, fact AS (
    SELECT facility_id, measure_id, date_key, city, state, zip_code, county, hospital_type, ownership_type,
           decimal_score, CAST(NULL AS INTEGER) AS integer_score, compared_to_national
    FROM fact_readm
    UNION ALL
    SELECT facility_id, measure_id, date_key, city, state, zip_code, county, hospital_type, ownership_type,
           CAST(NULL AS DECIMAL(8,2)), integer_score, CAST(NULL AS VARCHAR)
    FROM fact_wait
)
SELECT row_number() OVER (ORDER BY facility_id NULLS FIRST, measure_id NULLS FIRST, date_key NULLS FIRST,
                                   city NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST, county NULLS FIRST,
                                   hospital_type NULLS FIRST, ownership_type NULLS FIRST, decimal_score NULLS FIRST,
                                   integer_score NULLS FIRST, compared_to_national NULLS FIRST) AS fact_key,
       *
FROM fact
