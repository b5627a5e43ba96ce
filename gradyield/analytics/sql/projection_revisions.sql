-- uses: text_rules
WITH per_load AS (
    SELECT occupation_code, load_timestamp, employment_2024, employment_2034,
           occupational_openings_2024_2034_annual_avg AS annual_openings,
           median_annual_wage_2024 AS median_wage
    FROM projection_lines, text_rules WHERE NOT list_contains(null_tokens, occupation_code)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY occupation_code, load_timestamp)
), figures AS (
    SELECT *, TRY_CAST(regexp_extract(trim(replace(cell, ',', ''), ' '),
                                      '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS amount
    FROM per_load UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (employment_2024, employment_2034, annual_openings, median_wage))
)
SELECT n.occupation_code, n.load_timestamp AS changed_at, n.column_name,
       o.amount AS old_value, n.amount AS new_value
FROM figures n ASOF JOIN figures o
  ON o.occupation_code = n.occupation_code AND o.column_name = n.column_name
 AND n.load_timestamp > o.load_timestamp
WHERE o.amount IS DISTINCT FROM n.amount
