SELECT 'unplanned_visits' AS feed, facility_id, count(*) AS rows
FROM unplanned_visits u
WHERE lower(rtrim(measure_id)) = 'hybrid_hwr'
  AND NOT EXISTS (SELECT 1 FROM hosp_keys h WHERE h.fac_f = lower(rtrim(u.facility_id)))
GROUP BY facility_id
UNION ALL
SELECT 'timely_care' AS feed, facility_id, count(*) AS rows
FROM timely_care t
WHERE lower(rtrim(measure_id)) = 'op_18b'
  AND NOT EXISTS (SELECT 1 FROM hosp_keys h WHERE h.fac_f = lower(rtrim(t.facility_id)))
GROUP BY facility_id
