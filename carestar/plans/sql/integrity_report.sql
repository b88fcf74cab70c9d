, key_groups AS (SELECT lower(rtrim(facility_id)) AS k, count(*) AS n FROM hospital_general GROUP BY 1)
SELECT 'hospital_key' AS check_name,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM key_groups
UNION ALL
SELECT 'hospital_name_present', count(*) FILTER (WHERE facility_name IS NULL) FROM hospital_general
UNION ALL
SELECT 'hospital_state_present', count(*) FILTER (WHERE state IS NULL) FROM hospital_general
UNION ALL
SELECT 'hospital_widths', count(*) FILTER (
    WHERE length(rtrim(facility_id)) > 50 OR length(rtrim(facility_name)) > 200
       OR length(rtrim(city_town)) > 100 OR length(rtrim(state)) > 10 OR length(rtrim(zip_code)) > 20
       OR length(rtrim(county_parish)) > 100 OR length(rtrim(hospital_type)) > 100
       OR length(rtrim(hospital_ownership)) > 150)
FROM hospital_general
UNION ALL
SELECT 'readmission_facility_known', count(*) FROM unplanned_visits u
WHERE lower(rtrim(measure_id)) = 'hybrid_hwr'
  AND NOT EXISTS (SELECT 1 FROM hosp_keys h WHERE h.fac_f = lower(rtrim(u.facility_id)))
UNION ALL
SELECT 'wait_facility_known', count(*) FROM timely_care t
WHERE lower(rtrim(measure_id)) = 'op_18b'
  AND NOT EXISTS (SELECT 1 FROM hosp_keys h WHERE h.fac_f = lower(rtrim(t.facility_id)))
UNION ALL
SELECT 'fact_date_in_calendar',
       (SELECT count(*) FROM fact_readm WHERE date_key NOT BETWEEN 20200101 AND 20251231)
       + (SELECT count(*) FROM fact_wait WHERE date_key NOT BETWEEN 20200101 AND 20251231)
