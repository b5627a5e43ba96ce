-- uses: projection_figures
SELECT occupation_title, occupation_code, TRY_CAST(round(COLUMNS('20[23]4')) AS BIGINT),
       typical_entry_level_education, load_timestamp,
       coalesce(occupation_group, 'Other / Unmapped') AS occupation_group
FROM projection_figures LEFT JOIN lookup_occupations USING (occupation_title)
