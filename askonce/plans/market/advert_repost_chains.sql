WITH RECURSIVE links AS (
    SELECT a.seq, b.seq AS other FROM postings a JOIN postings b USING (url) WHERE url <> ''
    UNION
    SELECT a.seq, b.seq FROM postings a JOIN postings b USING (uuid) WHERE uuid <> ''
),
reachable AS (
    SELECT seq, seq AS origin FROM postings
    UNION
    SELECT other, origin FROM reachable JOIN links USING (seq) WHERE origin < other
),
vacancies AS (SELECT seq, min(origin) AS vacancy_seq FROM reachable GROUP BY seq)
SELECT seq, vacancy_seq, count(*) OVER vacancy AS sightings,
       count(DISTINCT nullif(url, '')) OVER vacancy AS urls
FROM postings JOIN vacancies USING (seq)
WINDOW vacancy AS (PARTITION BY vacancy_seq)
