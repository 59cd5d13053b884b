SELECT * FROM (
    SELECT coalesce(postings.seq, posting_seq) AS seq,
           CASE WHEN count(postings.seq) = 0 THEN 'unknown'
                WHEN count(status) = 0 THEN 'missing'
                WHEN count(*) FILTER (status = 'ok') = 0 THEN 'dropped'
                WHEN count(*) FILTER (status = 'ok') > 1 THEN 'duplicated' END AS problem,
           count(*) FILTER (status = 'ok') AS ok_receipts,
           count(*) FILTER (status <> 'ok') AS failed_receipts
    FROM postings FULL JOIN (SELECT DISTINCT * FROM output_receipts) ON postings.seq = posting_seq
    GROUP BY 1
)
WHERE problem IS NOT NULL
