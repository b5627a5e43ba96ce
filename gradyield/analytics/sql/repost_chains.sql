-- uses: latest_postings
WITH RECURSIVE links AS (
    SELECT a.job_id, b.job_id AS other
    FROM latest_postings a JOIN latest_postings b
      ON a.company = b.company AND a.job_title = b.job_title
     AND a.location IS NOT DISTINCT FROM b.location
     AND a.first_seen <= b.load_date + 7 AND b.first_seen <= a.load_date + 7
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.job_id, l.other FROM reached r JOIN links l ON l.job_id = r.other
)
SELECT r.job_id, first(other ORDER BY first_seen, other) AS chain_id, count(*) AS chain_size,
       min(first_seen) AS chain_start, max(load_date) AS chain_end
FROM reached r JOIN latest_postings p ON p.job_id = r.other
GROUP BY r.job_id
