SELECT company, state, effective_date::DATE AS layoff_date, load_date,
       count(DISTINCT job_id) AS open_jobs
FROM job_listings JOIN layoff_events USING (company, state)
WHERE abs(load_date - effective_date::DATE) <= 30
GROUP BY ALL
