SELECT file_name, line_no,
       fields[1] AS facility_id,
       fields[2] AS facility_name,
       fields[3] AS address,
       fields[4] AS city_town,
       fields[5] AS state,
       fields[6] AS zip_code,
       fields[7] AS county_parish,
       fields[8] AS telephone_number,
       fields[9] AS condition,
       fields[10] AS measure_id,
       fields[11] AS measure_name,
       fields[12] AS score,
       fields[13] AS sample,
       fields[14] AS footnote,
       fields[15] AS start_date,
       fields[16] AS end_date
FROM accepted_lines
WHERE starts_with(file_name, 'timely_care_')
