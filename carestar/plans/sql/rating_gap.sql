, by_rating AS (
    SELECT overall_rating,
           CAST(CAST((CASE WHEN sum(decimal_score) < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(sum(decimal_score) * 100 AS HUGEINT)) + count(decimal_score))
                        // (2 * count(decimal_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
               AS avg_score
    FROM fact_readm
    WHERE overall_rating IS NOT NULL AND decimal_score IS NOT NULL
    GROUP BY overall_rating
),
pair AS (
    SELECT max(CASE WHEN overall_rating = 1 THEN avg_score END) AS low_star_avg,
           max(CASE WHEN overall_rating = 5 THEN avg_score END) AS high_star_avg
    FROM by_rating
),
cents AS (
    SELECT low_star_avg, high_star_avg,
           CAST((low_star_avg - high_star_avg) * 1000000 AS HUGEINT) AS num,
           CAST(high_star_avg * 100 AS HUGEINT) AS den
    FROM pair
)
SELECT low_star_avg, high_star_avg,
       CASE WHEN den <> 0 THEN
           CAST(CAST((CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) END AS gap_pct
FROM cents
