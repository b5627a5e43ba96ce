-- The stored projections with their six measures read as decimal numbers.
SELECT occupation_title, occupation_code,
       TRY_CAST(regexp_extract(trim(replace(COLUMNS('20[23]4'), ',', ''), ' '),
                               '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 15)),
       typical_entry_level_education, load_timestamp, job_title
FROM employment_projections
