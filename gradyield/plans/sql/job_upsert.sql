-- uses: accepted_job_records
WITH batch AS (SELECT * EXCLUDE (origin) FROM accepted_job_records WHERE origin = 'extraction')
SELECT *, 'updated' AS action FROM batch SEMI JOIN job_listings USING (job_id, load_date)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN job_listings USING (job_id, load_date)
UNION ALL
SELECT *, 'kept' FROM job_listings ANTI JOIN batch USING (job_id, load_date)
WHERE load_date IN (SELECT load_date FROM batch)
