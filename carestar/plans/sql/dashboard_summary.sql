-- Every fact row next to its group; text in its smallest spelling in the fact.
, fact AS (
    SELECT facility_id, measure_id, date_key, state, hospital_type, ownership_type, overall_rating,
           CAST(decimal_score AS DECIMAL(12,2)) AS score, compared_to_national
    FROM fact_readm
    UNION ALL
    SELECT facility_id, measure_id, date_key, state, hospital_type, ownership_type, overall_rating,
           CAST(integer_score AS DECIMAL(12,2)), CAST(NULL AS VARCHAR)
    FROM fact_wait
),
spelled AS (
    SELECT * EXCLUDE (state, hospital_type, ownership_type),
           min(state) OVER (PARTITION BY lower(rtrim(state))) AS state,
           min(hospital_type) OVER (PARTITION BY lower(rtrim(hospital_type))) AS hospital_type,
           min(ownership_type) OVER (PARTITION BY lower(rtrim(ownership_type))) AS ownership_type
    FROM fact
)
SELECT measure_id, date_key // 10000 AS year, (date_key // 100 % 100 + 2) // 3 AS quarter,
       state, hospital_type, ownership_type, overall_rating,
       count(*) AS fact_rows, count(DISTINCT facility_id) AS hospitals,
       count(*) FILTER (lower(compared_to_national) LIKE '%worse%') AS worse_rows,
       count(score) AS scored_rows, CAST(sum(score) AS DECIMAL(28,2)) AS score_sum,
       min(score) AS min_score, max(score) AS max_score
FROM spelled
GROUP BY ALL
