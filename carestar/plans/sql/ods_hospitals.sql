SELECT facility_id, facility_name, city, state, zip_code, county, hospital_type, ownership_type, overall_rating
FROM hosp
