-- uses: daily_category_counts
SELECT d.*,
       (SELECT avg(job_count) FROM daily_category_counts w
        WHERE w.category = d.category AND w.load_date BETWEEN d.load_date - 6 AND d.load_date)
           AS avg_7d,
       d.job_count / (SELECT count(*) FROM job_listings j WHERE j.load_date = d.load_date) AS share,
       (d.job_count - e.job_count) / nullif(e.job_count, 0) AS weekly_growth
FROM daily_category_counts d
LEFT JOIN daily_category_counts e ON e.category = d.category AND e.load_date = d.load_date - 7
