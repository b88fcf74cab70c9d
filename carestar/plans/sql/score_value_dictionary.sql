, s AS (
    SELECT 'unplanned_visits' AS feed, score FROM unplanned_visits
    UNION ALL
    SELECT 'timely_care' AS feed, score FROM timely_care
),
g AS (SELECT feed, score AS score_text, count(*) AS rows FROM s GROUP BY feed, score),
p AS (
    SELECT feed, score_text, rows,
           CASE WHEN regexp_full_match(trim(score_text), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(trim(score_text) AS DECIMAL(8,2)) END AS as_decimal,
           CASE WHEN regexp_full_match(trim(score_text), '[+-]?[0-9]+')
                THEN try_cast(trim(score_text) AS INTEGER) END AS as_int
    FROM g
)
SELECT feed, score_text, rows, as_decimal, as_int,
       CASE WHEN score_text IS NULL OR score_text = '' THEN 'missing'
            WHEN lower(trim(score_text)) = 'not available' THEN 'sentinel'
            WHEN as_decimal IS NOT NULL THEN 'number'
            ELSE 'invalid' END AS kind
FROM p
