, by_rating AS (
    SELECT overall_rating,
           CAST(CAST((CASE WHEN sum(decimal_score) < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(sum(decimal_score) * 100 AS HUGEINT)) + count(decimal_score))
                        // (2 * count(decimal_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
               AS avg_score
    FROM fact_readm WHERE overall_rating IS NOT NULL AND decimal_score IS NOT NULL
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
),
gap AS (
    SELECT low_star_avg, high_star_avg,
           CASE WHEN den <> 0 THEN
               CAST(CAST((CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END)
                         * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(18,0))
                    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) END AS gap_pct
    FROM cents
),
oc AS (
    SELECT count(*) AS outlier_rows, count(DISTINCT facility_id) AS outlier_hospitals
    FROM fact_readm WHERE overall_rating >= 4 AND lower(compared_to_national) LIKE '%worse%'
),
types AS (
    SELECT lower(rtrim(hospital_type)) AS t,
           CAST(CAST((CASE WHEN sum(integer_score) < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(sum(integer_score) * 100 AS HUGEINT)) + count(integer_score))
                        // (2 * count(integer_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2))
               AS avg_minutes
    FROM fact_wait WHERE integer_score IS NOT NULL GROUP BY 1
),
owners AS (
    SELECT lower(rtrim(ownership_type)) AS o,
           CAST(CAST((CASE WHEN sum(decimal_score) < 0 THEN -1 ELSE 1 END)
                     * ((2 * abs(CAST(sum(decimal_score) * 100 AS HUGEINT)) + count(decimal_score))
                        // (2 * count(decimal_score))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
               AS avg_score
    FROM fact_readm WHERE decimal_score IS NOT NULL AND ownership_type IS NOT NULL GROUP BY 1
)
SELECT 'low_star_avg_readmission' AS finding, CAST(low_star_avg AS DECIMAL(12,2)) AS value FROM gap
UNION ALL SELECT 'high_star_avg_readmission', CAST(high_star_avg AS DECIMAL(12,2)) FROM gap
UNION ALL SELECT 'rating_gap_pct', CAST(gap_pct AS DECIMAL(12,2)) FROM gap
UNION ALL SELECT 'high_rated_worse_rows', CAST(outlier_rows AS DECIMAL(12,2)) FROM oc
UNION ALL SELECT 'high_rated_worse_hospitals', CAST(outlier_hospitals AS DECIMAL(12,2)) FROM oc
UNION ALL SELECT 'er_wait_acute_care',
    (SELECT CAST(avg_minutes AS DECIMAL(12,2)) FROM types WHERE t = 'acute care hospitals')
UNION ALL SELECT 'er_wait_critical_access',
    (SELECT CAST(avg_minutes AS DECIMAL(12,2)) FROM types WHERE t = 'critical access hospitals')
UNION ALL SELECT 'readmission_physician',
    (SELECT CAST(avg_score AS DECIMAL(12,2)) FROM owners WHERE o = 'physician')
UNION ALL SELECT 'readmission_government_state',
    (SELECT CAST(avg_score AS DECIMAL(12,2)) FROM owners WHERE o = 'government - state')
