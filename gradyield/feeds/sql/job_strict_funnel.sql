-- uses: cleaned_job_records
SELECT load_date,
       count(*) AS rows_read,
       count(*) FILTER (NOT complete) AS rows_invalid,
       count(*) FILTER (complete AND NOT kept) AS duplicates_removed,
       count(*) FILTER (kept) AS rows_kept,
       count(salary_min) FILTER (kept) AS jobs_with_salary,
       count(DISTINCT company) FILTER (kept) AS unique_companies,
       count(DISTINCT category) FILTER (kept) AS unique_categories,
       min(posting_date) FILTER (kept) AS earliest_posting,
       max(posting_date) FILTER (kept) AS latest_posting
FROM cleaned_job_records WHERE origin = 'strict'
GROUP BY ALL
