WITH per_key AS (
    SELECT 'job_listings' AS table_name, job_id IS NULL OR load_date IS NULL AS has_null,
           count(*) AS n
    FROM job_listings GROUP BY job_id, load_date
    UNION ALL
    SELECT 'institutions', institution_id IS NULL, count(*)
    FROM institutions GROUP BY institution_id
    UNION ALL
    SELECT 'employment_projections', occupation_code IS NULL OR job_title IS NULL, count(*)
    FROM employment_projections GROUP BY occupation_code, job_title
    UNION ALL
    SELECT 'layoff_events', company IS NULL OR effective_date IS NULL OR state IS NULL, count(*)
    FROM layoff_events GROUP BY company, effective_date, state
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
       total_rows - null_key_rows - count(*) FILTER (NOT has_null) AS surplus_rows,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM (SELECT unnest(['job_listings', 'institutions', 'employment_projections', 'layoff_events'])
             AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
