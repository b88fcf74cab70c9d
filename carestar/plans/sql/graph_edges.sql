, nodes AS (SELECT facility_id, facility_name, state, overall_rating, lower(rtrim(state)) AS state_f FROM hosp)
SELECT a.facility_id AS src, b.facility_id AS dst, 'Critical Care Escalation' AS transfer_reason,
       CAST(CAST(('0x' || substr(md5('42|' || a.facility_id || '|' || b.facility_id), 1, 8)) AS BIGINT) % 60 + 10
            AS INTEGER) AS simulated_distance_miles
FROM nodes a JOIN nodes b ON a.state_f = b.state_f AND a.facility_id <> b.facility_id
WHERE a.overall_rating <= 2 AND b.overall_rating >= 4
