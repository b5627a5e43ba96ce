SELECT load_date, count(job_id) AS job_rows,
       count(*) FILTER (extracted_at::DATE > load_date) AS late_rows,
       max(extracted_at::DATE - load_date)::INT AS max_delay_days
FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
             AS load_date
      FROM job_listings)
LEFT JOIN job_listings USING (load_date)
GROUP BY load_date
