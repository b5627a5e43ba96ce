-- uses: accepted_job_records
WITH batch AS (SELECT * EXCLUDE (origin) FROM accepted_job_records WHERE origin = 'standard')
SELECT * FROM batch
UNION ALL
SELECT * FROM job_listings ANTI JOIN batch USING (job_id, load_date)
