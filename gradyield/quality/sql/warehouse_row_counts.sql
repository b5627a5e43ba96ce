-- uses: stg_institution, stg_jobs, stg_layoffs, stg_projections, degree_roi_outlook
SELECT *, row_count > 0 AS non_empty FROM (
    SELECT 'job_listings' AS relation_name, 'raw' AS layer, count(*) AS row_count FROM job_listings
    UNION ALL SELECT 'institutions', 'raw', count(*) FROM institutions
    UNION ALL SELECT 'employment_projections', 'raw', count(*) FROM employment_projections
    UNION ALL SELECT 'layoff_events', 'raw', count(*) FROM layoff_events
    UNION ALL SELECT 'stg_institution', 'staging', count(*) FROM stg_institution
    UNION ALL SELECT 'stg_jobs', 'staging', count(*) FROM stg_jobs
    UNION ALL SELECT 'stg_layoffs', 'staging', count(*) FROM stg_layoffs
    UNION ALL SELECT 'stg_projections', 'staging', count(*) FROM stg_projections
    UNION ALL SELECT 'degree_roi_outlook', 'mart', count(*) FROM degree_roi_outlook
)
