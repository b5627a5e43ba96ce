-- uses: job_page_results
-- The flat records of the pages that count, by the standard and by the strict rules.
WITH readable AS (
    SELECT 'standard' AS origin, * FROM job_page_results WHERE answered
    UNION ALL
    SELECT 'strict', * FROM job_page_results WHERE answered AND is_object
), records AS (
    SELECT * EXCLUDE (results), unnest(results) AS r, unnest(range(len(results)))::INT AS position
    FROM readable p
    WHERE NOT EXISTS (
        SELECT 1 FROM readable e
        WHERE e.origin = p.origin AND e.search_id = p.search_id
          AND e.page < p.page AND len(e.results) = 0)
)
SELECT origin, search_id, page, position, load_date, fetched_at, category_pos,
       coalesce(r ->> 'id', '') AS job_id,
       coalesce(r ->> 'title', '') AS job_title,
       coalesce(r ->> '$.company.display_name', '') AS company,
       r ->> 'salary_min' AS salary_min,
       r ->> 'salary_max' AS salary_max,
       coalesce(r ->> 'description', '') AS description,
       coalesce(r ->> 'created', '') AS posting_date,
       coalesce(r ->> '$.location.display_name', '') AS location,
       CASE WHEN origin = 'strict' THEN coalesce(r ->> '$.category.label', '')
            WHEN json_type(r, '$.category') = 'OBJECT'
                THEN coalesce(nullif(r ->> '$.category.tag', ''), category)
            ELSE coalesce(nullif(r ->> 'category', ''), category) END AS category,
       coalesce(r ->> 'contract_type', '') AS contract_type,
       coalesce(r ->> 'contract_time', '') AS contract_time,
       TRY_CAST(r ->> 'latitude' AS DOUBLE) AS latitude,
       TRY_CAST(r ->> 'longitude' AS DOUBLE) AS longitude,
       coalesce(r ->> 'redirect_url', '') AS redirect_url
FROM records
