, nodes AS (SELECT facility_id, facility_name, state, overall_rating, lower(rtrim(state)) AS state_f FROM hosp)
SELECT b.facility_id, b.facility_name, b.state, b.overall_rating, count(*) AS inbound_edges
FROM nodes a JOIN nodes b ON a.state_f = b.state_f AND a.facility_id <> b.facility_id
WHERE a.overall_rating <= 2 AND b.overall_rating >= 4
GROUP BY b.facility_id, b.facility_name, b.state, b.overall_rating
