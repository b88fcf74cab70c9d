SELECT measure_id, facility_id, date_key, count(*) AS fact_rows
FROM (SELECT measure_id, facility_id, date_key FROM fact_readm
      UNION ALL SELECT measure_id, facility_id, date_key FROM fact_wait)
WHERE date_key NOT BETWEEN 20200101 AND 20251231
GROUP BY measure_id, facility_id, date_key
