-- uses: latest_postings
WITH mentions AS (
    SELECT category, salary_avg,
           unnest(list_distinct(regexp_extract_all(lower(description), '\pL+'))) AS term
    FROM latest_postings
), usage AS (
    SELECT category, term, count(*) AS postings,
           count(*) / sum(count(*)) OVER (PARTITION BY term) AS category_share,
           avg(salary_avg) AS avg_salary
    FROM mentions WHERE length(term) >= 3 GROUP BY category, term
)
SELECT category, term,
       (row_number() OVER (PARTITION BY category
                           ORDER BY category_share DESC, postings DESC, term))::INT AS term_rank,
       postings, category_share, avg_salary
FROM usage WHERE postings >= 3 QUALIFY term_rank <= 20
