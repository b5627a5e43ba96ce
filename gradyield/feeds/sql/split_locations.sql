-- uses: cleaned_job_records
SELECT record_id, location, city, state FROM cleaned_job_records WHERE origin = 'extraction'
