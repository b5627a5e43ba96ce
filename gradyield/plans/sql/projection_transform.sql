-- uses: text_rules
WITH cells AS (
    SELECT line_id, load_timestamp, null_tokens, padding,
           CASE WHEN NOT list_contains(null_tokens, COLUMNS(l.* EXCLUDE (line_id, load_timestamp)))
                THEN COLUMNS(l.* EXCLUDE (line_id, load_timestamp)) END
    FROM projection_lines l, text_rules
), pieces AS (
    SELECT *, list_filter(
        list_transform(string_split(occupation_title, '*'),
                       lambda piece: regexp_replace(piece, padding, '', 'g')),
        lambda piece: piece <> '') AS titles
    FROM cells WHERE regexp_replace(occupation_title, padding, '', 'g') <> 'nan'
), expanded AS (
    SELECT *, unnest(CASE WHEN len(titles) = 1 THEN titles ELSE titles[2:] END) AS title FROM pieces
)
SELECT line_id,
       CASE WHEN NOT list_contains(null_tokens, titles[1]) THEN titles[1] END AS occupation_title,
       CASE WHEN NOT list_contains(null_tokens, title) THEN title END AS job_title,
       occupation_code, employment_2024, employment_2034, employment_change_2024_2034,
       employment_percent_change_2024_2034, occupational_openings_2024_2034_annual_avg,
       median_annual_wage_2024, typical_entry_level_education, education_code,
       coalesce(work_experience_in_related_occupation, '0')
           AS work_experience_in_related_occupation,
       workex_code, typical_on_the_job_training, tr_code, load_timestamp
FROM expanded
