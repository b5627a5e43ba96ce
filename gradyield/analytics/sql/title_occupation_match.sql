WITH posted AS (
    SELECT job_title, list_distinct(regexp_extract_all(lower(job_title), '[\pL\pN]+')) AS words
    FROM job_listings GROUP BY job_title
), listed AS (
    SELECT job_title, min(occupation_code) AS occupation_code,
           list_distinct(regexp_extract_all(lower(job_title), '[\pL\pN]+')) AS words
    FROM employment_projections WHERE occupation_code IS NOT NULL GROUP BY job_title
), pairs AS (
    SELECT p.job_title, l.job_title AS matched_title, occupation_code,
           count(*) / (any_value(len(p.words) + len(l.words)) - count(*)) AS similarity
    FROM (SELECT *, unnest(words) AS word FROM posted) p
    JOIN (SELECT *, unnest(words) AS word FROM listed) l USING (word)
    GROUP BY ALL
)
SELECT * FROM pairs WHERE similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY job_title ORDER BY similarity DESC, matched_title) = 1
