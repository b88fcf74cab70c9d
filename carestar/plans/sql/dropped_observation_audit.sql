, r AS (SELECT lower(rtrim(facility_id)) AS fac_f, count(*) AS n FROM ods_readm GROUP BY 1),
w AS (SELECT lower(rtrim(facility_id)) AS fac_f, count(*) AS n FROM ods_wait GROUP BY 1)
SELECT h.facility_id,
       CASE WHEN h.city IS NULL THEN 'no city'
            WHEN h.hospital_type IS NULL THEN 'no hospital type'
            ELSE 'no ownership type' END AS reason,
       coalesce(r.n, 0) AS readmission_rows, coalesce(w.n, 0) AS wait_rows
FROM hosp_keys h
LEFT JOIN r ON r.fac_f = h.fac_f
LEFT JOIN w ON w.fac_f = h.fac_f
WHERE (h.city IS NULL OR h.hospital_type IS NULL OR h.ownership_type IS NULL)
  AND coalesce(r.n, 0) + coalesce(w.n, 0) > 0
