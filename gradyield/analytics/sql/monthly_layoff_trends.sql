-- uses: stg_layoffs
WITH dated AS (
    SELECT *, date_trunc('month', effective_date)::DATE AS month_start
    FROM stg_layoffs WHERE effective_date IS NOT NULL
), months AS (
    SELECT occupation_group,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY occupation_group
), totals AS (
    SELECT occupation_group, month_start, count(effective_date) AS notices,
           coalesce(sum(number_of_workers), 0)::BIGINT AS workers
    FROM months LEFT JOIN dated USING (occupation_group, month_start) GROUP BY ALL
)
SELECT *, (sum(workers) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS workers_12m,
       lag(workers, 12) OVER by_month AS workers_year_before
FROM totals WINDOW by_month AS (PARTITION BY occupation_group ORDER BY month_start)
