-- Typed hospitals, kept observations, dimensions and fact rows of the quality
-- star, computed row by row (each fan-out row materialised) to state expected results.
WITH
hosp AS (
    SELECT facility_id, facility_name, city_town AS city, state, zip_code, county_parish AS county,
           hospital_type, hospital_ownership AS ownership_type,
           CASE WHEN regexp_full_match(trim(overall_rating), '[+-]?[0-9]+')
                THEN try_cast(trim(overall_rating) AS INTEGER) END AS overall_rating
    FROM hospital_general
),
hosp_keys AS (
    SELECT *, lower(rtrim(facility_id)) AS fac_f, lower(rtrim(city)) AS city_f, lower(rtrim(state)) AS state_f,
           lower(rtrim(zip_code)) AS zip_f, lower(rtrim(county)) AS county_f,
           lower(rtrim(hospital_type)) AS type_f, lower(rtrim(ownership_type)) AS owner_f
    FROM hosp
),
ods_readm AS (
    SELECT facility_id, measure_id,
           CASE WHEN lower(trim(compared_to_national)) = 'not available' THEN NULL ELSE compared_to_national END
               AS compared_to_national,
           CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(trim(score) AS DECIMAL(8,2)) END AS score,
           CAST(coalesce(
               CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(trim(end_date), '%m/%d/%Y') END,
               CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(trim(end_date), '%Y-%m-%d') END) AS DATE) AS end_date
    FROM unplanned_visits
    WHERE lower(rtrim(measure_id)) = 'hybrid_hwr'
      AND lower(rtrim(facility_id)) IN (SELECT fac_f FROM hosp_keys)
),
ods_wait AS (
    SELECT facility_id, measure_id,
           CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+')
                THEN try_cast(trim(score) AS INTEGER) END AS wait_time_minutes,
           CAST(coalesce(
               CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(trim(end_date), '%m/%d/%Y') END,
               CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(trim(end_date), '%Y-%m-%d') END) AS DATE) AS end_date
    FROM timely_care
    WHERE lower(rtrim(measure_id)) = 'op_18b'
      AND lower(rtrim(facility_id)) IN (SELECT fac_f FROM hosp_keys)
),
dim_location AS (
    SELECT lower(rtrim(city)) AS city_f, lower(rtrim(state)) AS state_f, lower(rtrim(zip_code)) AS zip_f,
           lower(rtrim(county)) AS county_f,
           min(city) AS city, min(state) AS state, min(zip_code) AS zip_code, min(county) AS county
    FROM hosp WHERE city IS NOT NULL
    GROUP BY lower(rtrim(city)), lower(rtrim(state)), lower(rtrim(zip_code)), lower(rtrim(county))
),
dim_ownership AS (
    SELECT lower(rtrim(hospital_type)) AS type_f, lower(rtrim(ownership_type)) AS owner_f,
           min(hospital_type) AS hospital_type, min(ownership_type) AS ownership_type
    FROM hosp WHERE hospital_type IS NOT NULL
    GROUP BY lower(rtrim(hospital_type)), lower(rtrim(ownership_type))
),
resolved AS (
    SELECT h.fac_f, h.facility_id, h.facility_name, h.overall_rating,
           l.city, l.state, l.zip_code, l.county, o.hospital_type, o.ownership_type
    FROM hosp_keys h
    JOIN dim_location l ON l.city_f = h.city_f AND l.state_f = h.state_f /*EXACT_LOCATION*/
    JOIN dim_ownership o ON o.type_f = h.type_f AND o.owner_f = h.owner_f
),
fact_readm AS (
    SELECT r.facility_id, 'Hybrid_HWR' AS measure_id,
           coalesce(CAST(year(o.end_date) * 10000 + month(o.end_date) * 100 + day(o.end_date) AS INTEGER), 20240101)
               AS date_key,
           r.city, r.state, r.zip_code, r.county, r.hospital_type, r.ownership_type,
           o.score AS decimal_score, o.compared_to_national,
           r.facility_name, r.overall_rating
    FROM ods_readm o JOIN resolved r ON lower(rtrim(o.facility_id)) = r.fac_f
),
fact_wait AS (
    SELECT r.facility_id, 'OP_18b' AS measure_id,
           coalesce(CAST(year(o.end_date) * 10000 + month(o.end_date) * 100 + day(o.end_date) AS INTEGER), 20240101)
               AS date_key,
           r.city, r.state, r.zip_code, r.county, r.hospital_type, r.ownership_type,
           o.wait_time_minutes AS integer_score,
           r.facility_name, r.overall_rating
    FROM ods_wait o JOIN resolved r ON lower(rtrim(o.facility_id)) = r.fac_f
)
