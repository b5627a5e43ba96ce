-- uses: text_rules
WITH cells AS (
    SELECT line_id,
           CASE WHEN NOT list_contains(null_tokens, COLUMNS(l.* EXCLUDE (line_id, load_timestamp)))
                THEN COLUMNS(l.* EXCLUDE (line_id, load_timestamp)) END,
           load_timestamp, padding
    FROM layoff_lines l, text_rules
), dated AS (
    SELECT *, list_transform(
        list_transform([warn_received_date, effective_date],
                       lambda d: regexp_replace(d, padding, '', 'g')),
        lambda d: CASE
            WHEN regexp_full_match(d, '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)?')
            THEN try_strptime(d, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
            END) AS moments
    FROM cells
)
SELECT * EXCLUDE (padding, moments) REPLACE (
    TRY_CAST(round(TRY_CAST(regexp_extract(
        regexp_replace(replace(number_of_workers, ',', ''), padding, '', 'g'),
        '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 15))) AS BIGINT) AS number_of_workers,
    moments[1] AS warn_received_date, moments[2] AS effective_date)
FROM dated
