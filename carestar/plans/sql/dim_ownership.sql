SELECT row_number() OVER (ORDER BY hospital_type NULLS FIRST, ownership_type NULLS FIRST) AS ownership_key,
       hospital_type, ownership_type
FROM dim_ownership
