SELECT CASE WHEN starts_with(file_name, 'hospital_general_') THEN 'hospital_general'
            WHEN starts_with(file_name, 'unplanned_visits_') THEN 'unplanned_visits'
            ELSE 'timely_care' END AS feed,
       file_name, line_no, fields[1] AS facility_id,
       CASE WHEN starts_with(file_name, 'unplanned_visits_') THEN fields[9]
            WHEN starts_with(file_name, 'timely_care_') THEN fields[10] END AS measure_id,
       CASE WHEN starts_with(file_name, 'unplanned_visits_') THEN fields[13]
            WHEN starts_with(file_name, 'timely_care_') THEN fields[12] END AS score,
       CASE WHEN starts_with(file_name, 'unplanned_visits_') THEN fields[20]
            WHEN starts_with(file_name, 'timely_care_') THEN fields[16] END AS end_date
FROM accepted_lines
