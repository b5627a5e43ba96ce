-- uses: stg_lookups
WITH facts AS (
    SELECT 'CATEGORY' AS lookup_type, category AS raw_value, count(*) AS fact_rows
    FROM job_listings GROUP BY category
    UNION ALL SELECT 'INDUSTRY', industry, count(*) FROM layoff_events GROUP BY industry
    UNION ALL
    SELECT 'OCCUPATION_TITLE', occupation_title, count(*)
    FROM employment_projections GROUP BY occupation_title
)
SELECT f.lookup_type, f.raw_value,
       CASE WHEN f.raw_value IS NULL THEN 'null_value'
            WHEN count(l.raw_value) = 0 THEN 'missing'
            WHEN count(l.raw_value) > 1 THEN 'repeated'
            WHEN count(occupation_group) = 0 THEN 'null_group' END AS problem,
       fact_rows, count(l.raw_value) AS lookup_rows
FROM facts f LEFT JOIN stg_lookups l ON l.lookup_type = f.lookup_type AND l.raw_value = f.raw_value
GROUP BY f.lookup_type, f.raw_value, fact_rows
HAVING problem IS NOT NULL
