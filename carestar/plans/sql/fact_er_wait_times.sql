SELECT facility_id, measure_id, date_key, city, state, zip_code, county, hospital_type, ownership_type,
       integer_score
FROM fact_wait
