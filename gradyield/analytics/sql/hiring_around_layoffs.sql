-- uses: latest_postings
WITH employers AS (
    SELECT company, regexp_replace(trim(regexp_replace(lower(company), '[^\pL\pN]+', ' ', 'g')),
                                   ' (inc|llc|corp|ltd|co)$', '') AS employer
    FROM (SELECT company FROM layoff_events UNION SELECT company FROM job_listings)
), layoffs AS (
    SELECT employer, effective_date::DATE AS layoff_date, count(*) AS notices,
           sum(number_of_workers)::BIGINT AS workers
    FROM layoff_events JOIN employers USING (company)
    WHERE employer <> '' AND effective_date IS NOT NULL GROUP BY ALL
)
SELECT l.*, count(*) FILTER (layoff_date - posting_date BETWEEN 1 AND 90) AS postings_before,
       count(*) FILTER (posting_date - layoff_date BETWEEN 0 AND 89) AS postings_after
FROM layoffs l LEFT JOIN (FROM latest_postings JOIN employers USING (company)) USING (employer)
GROUP BY ALL
