SELECT min(facility_id) AS facility_id, count(*) AS rows
FROM hospital_general
GROUP BY lower(rtrim(facility_id))
HAVING count(*) > 1 OR lower(rtrim(facility_id)) IS NULL
