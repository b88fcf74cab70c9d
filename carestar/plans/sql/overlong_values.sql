SELECT 'hospital_general' AS table_name, 'facility_id' AS column_name, 50 AS width,
       count(*) FILTER (WHERE length(rtrim(facility_id)) > 50) AS over_rows,
       CAST(max(length(rtrim(facility_id))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'facility_name' AS column_name, 200 AS width,
       count(*) FILTER (WHERE length(rtrim(facility_name)) > 200) AS over_rows,
       CAST(max(length(rtrim(facility_name))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'city_town' AS column_name, 100 AS width,
       count(*) FILTER (WHERE length(rtrim(city_town)) > 100) AS over_rows,
       CAST(max(length(rtrim(city_town))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'state' AS column_name, 10 AS width,
       count(*) FILTER (WHERE length(rtrim(state)) > 10) AS over_rows,
       CAST(max(length(rtrim(state))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'zip_code' AS column_name, 20 AS width,
       count(*) FILTER (WHERE length(rtrim(zip_code)) > 20) AS over_rows,
       CAST(max(length(rtrim(zip_code))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'county_parish' AS column_name, 100 AS width,
       count(*) FILTER (WHERE length(rtrim(county_parish)) > 100) AS over_rows,
       CAST(max(length(rtrim(county_parish))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'hospital_type' AS column_name, 100 AS width,
       count(*) FILTER (WHERE length(rtrim(hospital_type)) > 100) AS over_rows,
       CAST(max(length(rtrim(hospital_type))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'hospital_ownership' AS column_name, 150 AS width,
       count(*) FILTER (WHERE length(rtrim(hospital_ownership)) > 150) AS over_rows,
       CAST(max(length(rtrim(hospital_ownership))) AS INTEGER) AS max_length
FROM hospital_general
UNION ALL
SELECT 'unplanned_visits' AS table_name, 'facility_id' AS column_name, 50 AS width,
       count(*) FILTER (WHERE length(rtrim(facility_id)) > 50) AS over_rows,
       CAST(max(length(rtrim(facility_id))) AS INTEGER) AS max_length
FROM unplanned_visits
UNION ALL
SELECT 'unplanned_visits' AS table_name, 'measure_id' AS column_name, 50 AS width,
       count(*) FILTER (WHERE length(rtrim(measure_id)) > 50) AS over_rows,
       CAST(max(length(rtrim(measure_id))) AS INTEGER) AS max_length
FROM unplanned_visits
UNION ALL
SELECT 'unplanned_visits' AS table_name, 'compared_to_national' AS column_name, 100 AS width,
       count(*) FILTER (WHERE length(rtrim(compared_to_national)) > 100) AS over_rows,
       CAST(max(length(rtrim(compared_to_national))) AS INTEGER) AS max_length
FROM unplanned_visits
UNION ALL
SELECT 'timely_care' AS table_name, 'facility_id' AS column_name, 50 AS width,
       count(*) FILTER (WHERE length(rtrim(facility_id)) > 50) AS over_rows,
       CAST(max(length(rtrim(facility_id))) AS INTEGER) AS max_length
FROM timely_care
UNION ALL
SELECT 'timely_care' AS table_name, 'measure_id' AS column_name, 50 AS width,
       count(*) FILTER (WHERE length(rtrim(measure_id)) > 50) AS over_rows,
       CAST(max(length(rtrim(measure_id))) AS INTEGER) AS max_length
FROM timely_care
