-- uses: raw_job_records
-- Each marked-up text with its plain form. DuckDB has no HTML decoder, so this knows numeric
-- entities and common named ones only; the unit tests cover the whole HTML5 set.
WITH texts AS (
    SELECT DISTINCT unnest([job_title, company, description]) AS markup FROM raw_job_records
), decoded AS (
    SELECT markup, array_to_string(list_transform(
        regexp_extract_all(markup, '&#?[0-9a-zA-Z]+;?|&|[^&]+'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(TRY_CAST(piece[3:-2] AS INT))
            WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;')
                THEN chr(TRY_CAST('0' || piece[3:-2] AS INT))
            ELSE coalesce(MAP {
                '&amp;': '&', '&amp': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                '&nbsp;': chr(160), '&eacute;': 'é', '&bull;': '•', '&check;': '✓'}[piece], piece)
            END), '') AS text
    FROM texts
)
SELECT markup,
       trim(regexp_replace(regexp_replace(text, '<[^>]+>', '', 'g'),
                           '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS plain
FROM decoded
