-- uses: latest_postings
WITH shares AS (
    SELECT state, category, company, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY state, category) AS share
    FROM latest_postings WHERE state IS NOT NULL GROUP BY state, category, company
)
SELECT state, category, sum(n)::BIGINT AS postings, count(*) AS employers,
       sum(share * share) AS concentration,
       first(company ORDER BY n DESC, company) AS top_company, max(share) AS top_share
FROM shares GROUP BY ALL
