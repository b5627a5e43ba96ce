-- Each posting's latest row, with the day on which it was first seen and its number of rows.
SELECT *, min(load_date) OVER posting AS first_seen, count(*) OVER posting AS days_seen
FROM job_listings
WINDOW posting AS (PARTITION BY job_id)
QUALIFY load_date = max(load_date) OVER posting
