-- uses: latest_postings, occupation_current
WITH postings AS (
    SELECT DISTINCT job_id, salary_avg, coalesce(occupation_group, 'Other / Unmapped') AS grp
    FROM latest_postings LEFT JOIN lookup_job_categories USING (category)
), notices AS (
    SELECT DISTINCT true AS notice, company, effective_date, state, number_of_workers,
           coalesce(occupation_group, 'Other / Unmapped') AS grp
    FROM (SELECT * FROM layoff_events QUALIFY row_number() OVER (
        PARTITION BY company, effective_date, state
        ORDER BY load_timestamp DESC, number_of_workers DESC NULLS LAST, industry NULLS LAST) = 1)
    LEFT JOIN lookup_industries USING (industry)
), occupations AS (
    SELECT DISTINCT occupation_code, employment_2024, employment_2034,
           coalesce(occupation_group, 'Other / Unmapped') AS grp
    FROM occupation_current LEFT JOIN lookup_occupations USING (occupation_title)
)
SELECT grp AS occupation_group, count(job_id) AS postings, count(notice) AS notices,
       count(occupation_code) AS occupations, avg(salary_avg) AS avg_salary,
       sum(number_of_workers)::BIGINT AS employees_laid_off,
       sum(employment_2024) AS employment_2024, sum(employment_2034) AS employment_2034,
       sum(number_of_workers) / nullif(count(job_id), 0) AS layoff_to_posting_ratio
FROM (FROM postings UNION ALL BY NAME FROM notices UNION ALL BY NAME FROM occupations)
GROUP BY grp
