SELECT file_name, line_no,
       fields[1] AS facility_id,
       fields[2] AS facility_name,
       fields[3] AS address,
       fields[4] AS city_town,
       fields[5] AS state,
       fields[6] AS zip_code,
       fields[7] AS county_parish,
       fields[8] AS telephone_number,
       fields[9] AS hospital_type,
       fields[10] AS hospital_ownership,
       fields[11] AS emergency_services,
       fields[12] AS birthing_friendly,
       fields[13] AS overall_rating,
       fields[14] AS overall_rating_footnote,
       fields[15] AS m1,
       fields[16] AS m2,
       fields[17] AS m3,
       fields[18] AS m4,
       fields[19] AS m5,
       fields[20] AS m6,
       fields[21] AS s1,
       fields[22] AS s2,
       fields[23] AS s3,
       fields[24] AS s4,
       fields[25] AS s5,
       fields[26] AS s6,
       fields[27] AS r1,
       fields[28] AS r2,
       fields[29] AS r3,
       fields[30] AS r4,
       fields[31] AS r5,
       fields[32] AS r6,
       fields[33] AS p1,
       fields[34] AS p2,
       fields[35] AS p3,
       fields[36] AS t1,
       fields[37] AS t2,
       fields[38] AS t3
FROM accepted_lines
WHERE starts_with(file_name, 'hospital_general_')
