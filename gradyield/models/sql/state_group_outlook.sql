-- uses: stg_jobs, stg_layoffs, state_names
SELECT *, employees_laid_off / job_postings AS layoff_to_posting_ratio
FROM (SELECT coalesce(spelled_out, state) AS state, occupation_group,
             count(*) AS job_postings, avg(salary_avg) AS avg_job_salary
      FROM stg_jobs LEFT JOIN state_names ON code = state WHERE state IS NOT NULL GROUP BY 1, 2)
FULL JOIN (
    SELECT coalesce(spelled_out, state) AS state, occupation_group,
           sum(number_of_workers)::BIGINT AS employees_laid_off
    FROM stg_layoffs LEFT JOIN state_names ON code = state WHERE state IS NOT NULL GROUP BY 1, 2
) USING (state, occupation_group)
