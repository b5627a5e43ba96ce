SELECT load_date, count(*) AS total_records, count(DISTINCT job_id) AS unique_jobs,
       count(DISTINCT company) AS unique_companies, count(DISTINCT category) AS unique_categories,
       min(posting_date) AS earliest_posting, max(posting_date) AS latest_posting,
       avg(salary_min) AS avg_min_salary, avg(salary_max) AS avg_max_salary,
       count(salary_min) AS jobs_with_salary
FROM job_listings GROUP BY ALL
