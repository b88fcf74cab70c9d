, u AS (SELECT *, count(*) AS copies FROM unplanned_visits GROUP BY ALL),
t AS (SELECT *, count(*) AS copies FROM timely_care GROUP BY ALL)
SELECT 'unplanned_visits' AS feed, sum(copies) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups, sum(copies) - count(*) AS extra_copies
FROM u
UNION ALL
SELECT 'timely_care' AS feed, sum(copies) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups, sum(copies) - count(*) AS extra_copies
FROM t
