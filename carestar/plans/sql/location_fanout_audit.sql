, per_city AS (SELECT city_f, state_f, count(*) AS location_rows FROM dim_location GROUP BY city_f, state_f),
r AS (SELECT lower(rtrim(facility_id)) AS fac_f, count(*) AS n FROM ods_readm GROUP BY 1),
w AS (SELECT lower(rtrim(facility_id)) AS fac_f, count(*) AS n FROM ods_wait GROUP BY 1)
SELECT h.facility_id, p.location_rows,
       coalesce(r.n, 0) AS readmission_rows, coalesce(w.n, 0) AS wait_rows,
       CASE WHEN EXISTS (SELECT 1 FROM dim_ownership o WHERE o.type_f = h.type_f AND o.owner_f = h.owner_f)
            THEN p.location_rows * (coalesce(r.n, 0) + coalesce(w.n, 0)) ELSE 0 END AS fact_rows
FROM hosp_keys h
JOIN per_city p ON p.city_f = h.city_f AND p.state_f = h.state_f
LEFT JOIN r ON r.fac_f = h.fac_f
LEFT JOIN w ON w.fac_f = h.fac_f
WHERE h.city IS NOT NULL
