-- uses: lookup_coverage, stg_lookups
WITH listed AS (
    SELECT lookup_type, raw_value AS similar_key, min(occupation_group) AS suggested_group
    FROM stg_lookups GROUP BY ALL HAVING count(DISTINCT occupation_group) = 1
), pairs AS (
    SELECT *, regexp_extract_all(lower(raw_value), '[\pL\pN]+') AS a,
           regexp_extract_all(lower(similar_key), '[\pL\pN]+') AS b
    FROM lookup_coverage JOIN listed USING (lookup_type) WHERE problem = 'missing'
)
SELECT lookup_type, raw_value, fact_rows, similar_key, suggested_group,
       len(list_intersect(a, b)) / nullif(len(list_distinct(a || b)), 0) AS similarity
FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (
    PARTITION BY lookup_type, raw_value ORDER BY similarity DESC, similar_key) = 1
