-- uses: posting_lifetimes
WITH followed AS (
    SELECT * FROM posting_lifetimes WHERE first_seen > (SELECT min(load_date) FROM job_listings)
), steps AS (
    SELECT s.category, s.span_days, count(*) AS at_risk,
           count(*) FILTER (f.span_days = s.span_days AND NOT still_open) AS closed
    FROM (SELECT DISTINCT category, span_days FROM followed) s
    JOIN followed f ON f.category = s.category AND f.span_days >= s.span_days
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY span_days) AS survival
FROM steps
