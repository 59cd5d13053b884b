SELECT min(seq) AS first_seq, cache_key, company, title, count(*) AS postings,
       count(*) OVER (PARTITION BY cache_key) AS pairs
FROM keyed
GROUP BY cache_key, company, title
QUALIFY pairs > 1
