, d AS (
    SELECT end_date FROM unplanned_visits
    UNION ALL
    SELECT end_date FROM timely_care
),
g AS (SELECT end_date AS end_date_text, count(*) AS rows FROM d GROUP BY end_date),
p AS (
    SELECT end_date_text, rows,
           CAST(coalesce(
               CASE WHEN regexp_full_match(trim(end_date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(trim(end_date_text), '%m/%d/%Y') END,
               CASE WHEN regexp_full_match(trim(end_date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(trim(end_date_text), '%Y-%m-%d') END) AS DATE) AS parsed_date
    FROM g
),
k AS (
    SELECT *, coalesce(CAST(year(parsed_date) * 10000 + month(parsed_date) * 100 + day(parsed_date) AS INTEGER),
                       20240101) AS date_key
    FROM p
)
SELECT end_date_text, rows, parsed_date, date_key, date_key BETWEEN 20200101 AND 20251231 AS in_calendar
FROM k
