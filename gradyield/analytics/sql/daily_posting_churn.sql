WITH runs AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous
    FROM (SELECT DISTINCT load_date FROM job_listings)
), today AS (
    SELECT job_id, category, load_date, true AS here,
           load_date = min(load_date) OVER (PARTITION BY job_id, category) AS is_new
    FROM job_listings
), yesterday AS (
    SELECT job_id, category, runs.load_date, true AS was_here
    FROM job_listings j JOIN runs ON runs.previous = j.load_date
)
SELECT load_date, category, count(here) AS active_jobs, count(*) FILTER (is_new) AS new_jobs,
       count(*) FILTER (here AND was_here) AS continued_jobs,
       active_jobs - new_jobs - continued_jobs AS returned_jobs,
       count(*) FILTER (here IS NULL) AS dropped_jobs
FROM today FULL JOIN yesterday USING (job_id, category, load_date)
GROUP BY load_date, category
