, s AS (
    SELECT 'unplanned_visits' AS feed, measure_id, facility_id, score FROM unplanned_visits
    UNION ALL
    SELECT 'timely_care' AS feed, measure_id, facility_id, score FROM timely_care
),
k AS (
    SELECT *,
           CASE WHEN score IS NULL OR score = '' THEN 'missing'
                WHEN lower(trim(score)) = 'not available' THEN 'sentinel'
                WHEN regexp_full_match(trim(score), '[+-]?[0-9]+(\.[0-9]+)?') THEN 'number'
                ELSE 'invalid' END AS kind
    FROM s
)
SELECT feed, measure_id, count(*) AS rows, count(DISTINCT lower(rtrim(facility_id))) AS hospitals,
       count(*) FILTER (WHERE kind = 'number') AS numeric_rows,
       count(*) FILTER (WHERE kind = 'sentinel') AS sentinel_rows,
       count(*) FILTER (WHERE kind = 'missing') AS missing_rows,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid_rows
FROM k
GROUP BY feed, measure_id
