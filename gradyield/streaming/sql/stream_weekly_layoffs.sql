-- uses: layoff_transform
SELECT state, date_trunc('week', effective_date)::DATE AS week_start, count(*) AS notices,
       sum(number_of_workers)::BIGINT AS workers
FROM (SELECT * FROM layoff_transform WHERE effective_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company, effective_date, state
                                 ORDER BY load_timestamp DESC, line_id DESC) = 1)
GROUP BY ALL
