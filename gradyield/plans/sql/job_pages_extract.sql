-- uses: job_page_records
SELECT * EXCLUDE (origin) FROM job_page_records WHERE origin = 'standard'
