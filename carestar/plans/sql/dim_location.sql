SELECT row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST, county NULLS FIRST)
           AS location_key,
       city, state, zip_code, county
FROM dim_location
