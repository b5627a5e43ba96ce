WITH RECURSIVE names AS (
    SELECT company, count(job_id) AS job_rows, count(*) - count(job_id) AS layoff_rows
    FROM (SELECT company, job_id FROM job_listings
          UNION ALL SELECT company, NULL FROM layoff_events)
    WHERE company IS NOT NULL GROUP BY company
), aliases AS (
    SELECT company, regexp_replace(trim(regexp_replace(lower(piece), '[^\pL\pN]+', ' ', 'g')),
                                   ' (inc|llc|corp|ltd|co)$', '') AS alias
    FROM (SELECT company, unnest(regexp_split_to_array(company, '(?i) (dba|fka) ')) AS piece
          FROM names)
), links AS (
    SELECT a.company, b.company AS other
    FROM aliases a JOIN aliases b USING (alias) WHERE alias <> ''
), reached AS (
    SELECT company, company AS other FROM names
    UNION
    SELECT r.company, l.other FROM reached r JOIN links l ON l.company = r.other
)
SELECT r.company, min(other) AS group_name, count(*) AS group_size,
       sum(job_rows)::BIGINT AS group_job_rows, sum(layoff_rows)::BIGINT AS group_layoff_rows
FROM reached r JOIN names n ON n.company = r.other
GROUP BY r.company
