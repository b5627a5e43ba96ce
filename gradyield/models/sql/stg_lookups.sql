SELECT 'CATEGORY' AS lookup_type, category AS raw_value, occupation_group FROM lookup_job_categories
UNION ALL
SELECT 'INDUSTRY', industry, occupation_group FROM lookup_industries
UNION ALL
SELECT 'OCCUPATION_TITLE', occupation_title, occupation_group FROM lookup_occupations
