, v AS (
    SELECT 'city_town' AS column_name, city_town AS value FROM hospital_general
    UNION ALL SELECT 'state', state FROM hospital_general
    UNION ALL SELECT 'county_parish', county_parish FROM hospital_general
    UNION ALL SELECT 'hospital_type', hospital_type FROM hospital_general
    UNION ALL SELECT 'hospital_ownership', hospital_ownership FROM hospital_general
)
SELECT column_name, lower(rtrim(value)) AS folded_value, count(DISTINCT value) AS spellings, count(*) AS rows
FROM v
WHERE value IS NOT NULL
GROUP BY column_name, lower(rtrim(value))
HAVING count(DISTINCT value) >= 2
