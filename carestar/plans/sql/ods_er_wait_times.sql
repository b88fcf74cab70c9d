SELECT row_number() OVER (ORDER BY facility_id NULLS FIRST, measure_id NULLS FIRST, wait_time_minutes NULLS FIRST,
                                   end_date NULLS FIRST) AS observation_id,
       facility_id, measure_id, wait_time_minutes, end_date
FROM ods_wait
