-- uses: cleaned_job_records
SELECT record_id, job_title, company, description
FROM cleaned_job_records WHERE origin = 'extraction'
