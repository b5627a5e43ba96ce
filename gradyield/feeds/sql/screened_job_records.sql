-- uses: cleaned_job_records, text_rules
-- The kept records with null words made null, and the list of table rules that each one breaks.
WITH texts AS (
    SELECT r.*, list_transform(
        [job_id, job_title, company, description, location, city, state, category,
         contract_type, contract_time, redirect_url],
        lambda v: CASE WHEN NOT list_contains(null_tokens, v)
                        AND lower(regexp_replace(v, padding, '', 'g'))
                            NOT IN ('nan', 'none', 'null', 'na', 'n/a', 'nan.0') THEN v END) AS t
    FROM cleaned_job_records r, text_rules
    WHERE kept
), nulled AS (
    SELECT * EXCLUDE (complete, kept, t) REPLACE (
        t[1] AS job_id, t[2] AS job_title, t[3] AS company, t[4] AS description, t[5] AS location,
        t[6] AS city, t[7] AS state, t[8] AS category, t[9] AS contract_type,
        t[10] AS contract_time, t[11] AS redirect_url,
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude)
    FROM texts
)
SELECT *, list_filter([
    CASE WHEN job_id IS NULL THEN 'job_id not_null' END,
    CASE WHEN job_title IS NULL THEN 'job_title not_null' END,
    CASE WHEN company IS NULL THEN 'company not_null' END,
    CASE WHEN category IS NULL THEN 'category not_null' END,
    CASE WHEN length(job_title) > 500 THEN 'job_title max_length' END,
    CASE WHEN length(company) > 500 THEN 'company max_length' END,
    CASE WHEN length(location) > 500 THEN 'location max_length' END,
    CASE WHEN length(job_id) > 255 THEN 'job_id max_length' END,
    CASE WHEN length(city) > 255 THEN 'city max_length' END,
    CASE WHEN length(category) > 255 THEN 'category max_length' END,
    CASE WHEN length(state) > 100 THEN 'state max_length' END,
    CASE WHEN length(contract_type) > 100 THEN 'contract_type max_length' END,
    CASE WHEN length(contract_time) > 100 THEN 'contract_time max_length' END
], lambda rule: rule IS NOT NULL) AS broken
FROM nulled
