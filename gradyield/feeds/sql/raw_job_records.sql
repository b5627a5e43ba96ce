-- uses: job_page_records
-- Raw records from all origins: the extractions, and the pages under either set of rules.
SELECT 'extraction' AS origin, * FROM job_extracts
UNION ALL BY NAME
SELECT * RENAME (fetched_at AS extracted_at) FROM job_page_records
