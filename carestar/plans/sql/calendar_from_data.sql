, b AS (
    SELECT min(end_date) AS s, max(end_date) AS e
    FROM (SELECT end_date FROM ods_readm UNION ALL SELECT end_date FROM ods_wait)
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM b WHERE s IS NOT NULL
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       year(d) AS year, month(d) AS month, quarter(d) AS quarter
FROM days
