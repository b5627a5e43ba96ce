-- uses: raw_job_records, plain_texts, text_rules
-- Every raw record with cleaned values. It is kept if it is the first complete one of its posting.
WITH parsed AS (
    SELECT r.*, padding,
           list_transform([salary_min, salary_max], lambda bound: TRY_CAST(regexp_extract(
               regexp_replace(bound, padding, '', 'g'),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) AS bounds,
           CASE WHEN isfinite(bounds[1]) THEN bounds[1] END AS low,
           CASE WHEN isfinite(bounds[2]) THEN bounds[2] END AS high,
           string_split(nullif(location, ''), ',') AS places,
           coalesce(job_id <> '' AND job_title <> '' AND (
               origin <> 'strict' OR company <> '' AND location <> '' AND category <> ''),
               false) AS complete
    FROM raw_job_records r, text_rules
)
SELECT origin, complete,
       complete AND row_number() OVER (
           PARTITION BY origin, complete, job_id, load_date,
                        CASE WHEN origin = 'extraction' THEN extracted_at END
           ORDER BY record_id, category_pos, search_id, page, position) = 1 AS kept,
       record_id, job_id, load_date,
       coalesce(t.plain, '') AS job_title,
       coalesce(c.plain, '') AS company,
       coalesce(d.plain, '') AS description,
       CASE WHEN low <> 0 AND high <> 0 AND low > high THEN high ELSE low END AS salary_min,
       CASE WHEN low <> 0 AND high <> 0 AND low > high THEN low ELSE high END AS salary_max,
       CASE WHEN low <> 0 AND high <> 0 THEN (low + high) / 2 END AS salary_avg,
       CASE WHEN regexp_full_match(posting_date,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN TRY_CAST(posting_date[:10] AS DATE) END AS posting_date,
       extracted_at, location,
       regexp_replace(places[1], padding, '', 'g') AS city,
       regexp_replace(places[2], padding, '', 'g') AS state,
       CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
       CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
       category, contract_type, contract_time, redirect_url
FROM parsed
LEFT JOIN plain_texts t ON t.markup = parsed.job_title
LEFT JOIN plain_texts c ON c.markup = parsed.company
LEFT JOIN plain_texts d ON d.markup = parsed.description
