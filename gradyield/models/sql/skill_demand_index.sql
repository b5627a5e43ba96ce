SELECT category, load_date, count(*) AS job_count, count(DISTINCT company) AS company_count,
       avg(salary_avg) AS avg_salary, median(salary_avg) AS median_salary,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary,
       count(salary_avg) AS jobs_with_salary
FROM job_listings GROUP BY ALL
