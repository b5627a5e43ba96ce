WITH paid AS (SELECT * FROM job_listings WHERE salary_avg > 0)
SELECT n.job_id, n.load_date, n.company, o.load_date AS previous_load_date,
       o.salary_avg AS old_salary, n.salary_avg AS new_salary,
       100 * (new_salary - old_salary) / old_salary AS change_pct
FROM paid n ASOF JOIN paid o ON n.job_id = o.job_id AND n.load_date > o.load_date
WHERE old_salary <> new_salary
