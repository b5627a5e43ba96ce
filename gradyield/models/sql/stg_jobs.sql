SELECT job_id, state, city, category, TRY_CAST(round(salary_avg) AS BIGINT) AS salary_avg,
       posting_date, load_date, coalesce(occupation_group, 'Other / Unmapped') AS occupation_group
FROM job_listings LEFT JOIN lookup_job_categories USING (category)
