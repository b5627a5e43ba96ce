-- uses: stg_jobs, stg_layoffs, stg_projections
SELECT occupation_group, job_postings, avg_job_salary, employees_laid_off,
       employees_laid_off / job_postings AS layoff_to_posting_ratio,
       employment_2024, employment_2034, employment_pct_change, median_annual_wage_2024
FROM (SELECT occupation_group, count(*) AS job_postings, avg(salary_avg) AS avg_job_salary
      FROM stg_jobs GROUP BY ALL)
FULL JOIN (SELECT occupation_group, sum(number_of_workers)::BIGINT AS employees_laid_off
           FROM stg_layoffs GROUP BY ALL) USING (occupation_group)
FULL JOIN (SELECT occupation_group, avg(COLUMNS('^(employment|median_annual_wage)_20[23]4$')),
                  avg(employment_percent_change_2024_2034) AS employment_pct_change
           FROM stg_projections GROUP BY ALL) USING (occupation_group)
