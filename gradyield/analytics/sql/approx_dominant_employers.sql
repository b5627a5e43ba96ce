SELECT company, count(*) AS approx_rows, (SELECT count(*) FROM job_listings) AS total_rows
FROM job_listings GROUP BY company
HAVING 200 * count(*) >= (SELECT count(*) FROM job_listings)
