SELECT company, load_date, count(*) AS active_positions,
       count(DISTINCT category) AS categories_hiring, avg(salary_avg) AS avg_offered_salary,
       count(DISTINCT state) AS locations_count
FROM job_listings GROUP BY ALL
