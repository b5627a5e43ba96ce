-- uses: cleaned_job_records
SELECT record_id, salary_min, salary_max, salary_avg
FROM cleaned_job_records WHERE origin = 'extraction'
