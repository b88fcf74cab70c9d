, files AS (
    SELECT file_name, count(DISTINCT delivery_id) AS deliveries, min(delivered_at) AS first_delivered_at
    FROM feed_files
    WHERE starts_with(file_name, 'hospital_general_') OR starts_with(file_name, 'unplanned_visits_')
       OR starts_with(file_name, 'timely_care_')
    GROUP BY file_name
),
bad AS (SELECT file_name, count(*) AS bad_lines FROM bad_lines GROUP BY file_name),
rows_ AS (SELECT file_name, count(*) AS data_rows FROM accepted_lines GROUP BY file_name)
SELECT f.file_name,
       CASE WHEN starts_with(f.file_name, 'hospital_general_') THEN 'hospital_general'
            WHEN starts_with(f.file_name, 'unplanned_visits_') THEN 'unplanned_visits'
            ELSE 'timely_care' END AS feed,
       f.deliveries, f.first_delivered_at,
       CASE WHEN coalesce(b.bad_lines, 0) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       coalesce(r.data_rows, 0) AS data_rows, coalesce(b.bad_lines, 0) AS bad_lines
FROM files f LEFT JOIN bad b ON b.file_name = f.file_name LEFT JOIN rows_ r ON r.file_name = f.file_name
