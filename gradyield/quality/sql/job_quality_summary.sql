SELECT max(load_date) AS load_date, count(*) AS total_records,
       count(DISTINCT job_id) AS unique_jobs,
       min(posting_date) AS earliest_date, max(posting_date) AS latest_date,
       avg(salary_min) AS avg_min_salary, avg(salary_max) AS avg_max_salary
FROM job_listings WHERE load_date = (SELECT max(load_date) FROM job_listings)
