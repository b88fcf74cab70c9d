SELECT facility_id, measure_id, date_key, city, state, zip_code, county, hospital_type, ownership_type,
       decimal_score, compared_to_national
FROM fact_readm
