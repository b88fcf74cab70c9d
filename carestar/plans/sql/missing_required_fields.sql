SELECT 'hospital_general' AS table_name, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS null_rows FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'facility_name' AS column_name, count(*) FILTER (WHERE facility_name IS NULL) AS null_rows FROM hospital_general
UNION ALL
SELECT 'hospital_general' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_rows FROM hospital_general
UNION ALL
SELECT 'unplanned_visits' AS table_name, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS null_rows FROM unplanned_visits
UNION ALL
SELECT 'unplanned_visits' AS table_name, 'measure_id' AS column_name, count(*) FILTER (WHERE measure_id IS NULL) AS null_rows FROM unplanned_visits
UNION ALL
SELECT 'timely_care' AS table_name, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS null_rows FROM timely_care
UNION ALL
SELECT 'timely_care' AS table_name, 'measure_id' AS column_name, count(*) FILTER (WHERE measure_id IS NULL) AS null_rows FROM timely_care
