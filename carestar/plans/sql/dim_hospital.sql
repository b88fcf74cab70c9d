SELECT row_number() OVER (ORDER BY facility_id NULLS FIRST, facility_name NULLS FIRST, overall_rating NULLS FIRST)
           AS hospital_key,
       facility_id, facility_name, overall_rating
FROM hosp
