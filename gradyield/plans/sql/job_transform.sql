-- uses: cleaned_job_records
SELECT * EXCLUDE (origin, complete, kept)
FROM cleaned_job_records WHERE origin = 'extraction' AND kept
