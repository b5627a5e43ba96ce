-- uses: daily_category_counts
WITH lines AS (
    SELECT category, max(load_date) AS last_run, avg(job_count) AS mean_jobs, avg(day) AS mean_day,
           coalesce(covar_pop(job_count, day) / nullif(var_pop(day), 0), 0) AS slope
    FROM (SELECT *, load_date - DATE '2000-01-01' AS day FROM daily_category_counts)
    GROUP BY category
)
SELECT category, last_run + ahead::INT AS forecast_date,
       greatest(mean_jobs + slope * (forecast_date - DATE '2000-01-01' - mean_day), 0)
           AS forecast_jobs,
       mean_jobs
FROM (SELECT *, unnest(generate_series(1, 14)) AS ahead FROM lines)
