SELECT job_id, record_id, load_date, extracted_at, job_title, company, category
FROM job_extracts ANTI JOIN job_listings USING (job_id)
WHERE job_id <> '' AND job_title <> ''
QUALIFY record_id = min(record_id) OVER (PARTITION BY job_id)
