-- uses: screened_job_records
-- Per origin, the row that a load merges for each posting and day.
SELECT * EXCLUDE (record_id, broken) FROM screened_job_records
WHERE len(broken) = 0
QUALIFY row_number() OVER (PARTITION BY origin, job_id, load_date ORDER BY extracted_at DESC) = 1
