-- uses: latest_postings
WITH runs AS (SELECT DISTINCT load_date AS run FROM job_listings)
SELECT job_id, company, category, first_seen, load_date AS last_seen, days_seen,
       load_date - first_seen + 1 AS span_days,
       (SELECT count(*) FROM runs WHERE run BETWEEN first_seen AND load_date) - days_seen
           AS runs_missed,
       load_date = (SELECT max(run) FROM runs) AS still_open
FROM latest_postings
