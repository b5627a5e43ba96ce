-- uses: layoff_transform
SELECT * EXCLUDE (line_id) FROM layoff_transform
QUALIFY row_number() OVER (
    PARTITION BY company, effective_date, state ORDER BY load_timestamp DESC, line_id DESC) = 1
UNION ALL
SELECT * FROM layoff_events e
WHERE NOT EXISTS (
    SELECT 1 FROM layoff_transform t
    WHERE t.company IS NOT DISTINCT FROM e.company AND t.state IS NOT DISTINCT FROM e.state
      AND t.effective_date IS NOT DISTINCT FROM e.effective_date)
