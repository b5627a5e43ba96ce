-- uses: cleaned_job_records
SELECT record_id, posting_date FROM cleaned_job_records WHERE origin = 'extraction'
