-- uses: stg_institution, stg_jobs, stg_layoffs, stg_projections, stg_lookups, degree_roi_outlook
WITH null_counts AS (
    SELECT 'stg_institution' AS model, count(*) - count(COLUMNS(['institution_id', 'state']))
    FROM stg_institution
    UNION ALL BY NAME
    SELECT 'stg_jobs' AS model, count(*) - count(COLUMNS(['job_id', 'state', 'occupation_group']))
    FROM stg_jobs
    UNION ALL BY NAME
    SELECT 'stg_layoffs' AS model,
           count(*) - count(COLUMNS(['state', 'occupation_group', 'number_of_workers']))
    FROM stg_layoffs
    UNION ALL BY NAME
    SELECT 'stg_projections' AS model,
           count(*) - count(COLUMNS(['occupation_title', 'occupation_group']))
    FROM stg_projections
    UNION ALL BY NAME
    SELECT 'stg_lookups' AS model, count(*) - count(COLUMNS(['raw_value', 'occupation_group']))
    FROM stg_lookups
    UNION ALL BY NAME
    SELECT 'degree_roi_outlook' AS model,
           count(*) - count(COLUMNS(['institution_id', 'institution_state', 'occupation_group']))
    FROM degree_roi_outlook
), results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'stg_jobs', 'job_id', 'unique', count(job_id)
    FROM (SELECT job_id FROM stg_jobs GROUP BY job_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_lookups', 'lookup_type', 'accepted_values', count(DISTINCT lookup_type)
    FROM stg_lookups WHERE lookup_type NOT IN ('CATEGORY', 'INDUSTRY', 'OCCUPATION_TITLE')
)
SELECT *, failures = 0 AS passed FROM results
