SELECT state, city, load_date, count(*) AS job_count, count(DISTINCT category) AS category_count,
       count(DISTINCT company) AS company_count, avg(salary_avg) AS avg_salary
FROM job_listings WHERE state IS NOT NULL GROUP BY ALL
