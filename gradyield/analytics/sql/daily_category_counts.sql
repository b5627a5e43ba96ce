-- The number of job rows of every category on every load date, 0 where it has none.
SELECT category, load_date, count(job_id) AS job_count
FROM (SELECT * FROM (SELECT DISTINCT category FROM job_listings),
                    (SELECT DISTINCT load_date FROM job_listings))
LEFT JOIN job_listings USING (category, load_date)
GROUP BY ALL
