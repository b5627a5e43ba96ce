-- uses: institution_pages_extract
WITH findings AS (
    SELECT load_date, unnest([
        CASE WHEN institution_id IS NULL THEN 'institution_id not_null' END,
        CASE WHEN same_id > 1 THEN 'institution_id unique' END,
        CASE WHEN length(institution_name) > 500 THEN 'institution_name max_length' END,
        CASE WHEN length(website) > 500 THEN 'website max_length' END,
        CASE WHEN length(city) > 255 THEN 'city max_length' END,
        CASE WHEN length(zip_code) > 20 THEN 'zip_code max_length' END,
        CASE WHEN length(state) > 10 THEN 'state max_length' END]) AS finding
    FROM (SELECT *, count(institution_id) OVER (PARTITION BY load_date, institution_id) AS same_id
          FROM institution_pages_extract)
)
SELECT load_date, split_part(finding, ' ', 1) AS column_name, split_part(finding, ' ', 2) AS rule,
       count(*) AS violations
FROM findings WHERE finding IS NOT NULL GROUP BY ALL
