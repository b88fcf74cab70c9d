SELECT file_name, line_no,
       fields[1] AS facility_id,
       fields[2] AS facility_name,
       fields[3] AS address,
       fields[4] AS city_town,
       fields[5] AS state,
       fields[6] AS zip_code,
       fields[7] AS county_parish,
       fields[8] AS telephone_number,
       fields[9] AS measure_id,
       fields[10] AS measure_name,
       fields[11] AS compared_to_national,
       fields[12] AS denominator,
       fields[13] AS score,
       fields[14] AS lower_estimate,
       fields[15] AS higher_estimate,
       fields[16] AS number_of_patients,
       fields[17] AS number_returned,
       fields[18] AS footnote,
       fields[19] AS start_date,
       fields[20] AS end_date
FROM accepted_lines
WHERE starts_with(file_name, 'unplanned_visits_')
