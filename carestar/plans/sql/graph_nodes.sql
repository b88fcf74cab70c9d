SELECT facility_id AS id, facility_id, facility_name, state, overall_rating FROM hosp
