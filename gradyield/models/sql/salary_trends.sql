SELECT category, posting_date, count(*) AS job_count, avg(salary_avg) AS avg_salary,
       quantile_cont(salary_avg, 0.25) AS q1_salary, median(salary_avg) AS median_salary,
       quantile_cont(salary_avg, 0.75) AS q3_salary
FROM job_listings WHERE salary_avg IS NOT NULL AND posting_date IS NOT NULL GROUP BY ALL
