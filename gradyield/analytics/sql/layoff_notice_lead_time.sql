SELECT state, year(effective_date)::INT AS effective_year, count(*) AS notices,
       median(days::DOUBLE) AS median_lead_days, count(*) FILTER (days < 60) AS short_notices,
       coalesce(sum(number_of_workers) FILTER (days < 60), 0)::BIGINT AS short_notice_workers,
       count(*) FILTER (days < 0) AS late_notices
FROM (SELECT *, effective_date::DATE - warn_received_date::DATE AS days FROM layoff_events)
WHERE days IS NOT NULL GROUP BY ALL
