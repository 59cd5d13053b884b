WITH latencies AS (
    SELECT produced_at::DATE AS posting_date, epoch_us(min(acked_at)) - epoch_us(produced_at) AS us
    FROM postings JOIN output_receipts ON seq = posting_seq AND status = 'ok'
    GROUP BY seq, produced_at
),
days AS (
    SELECT posting_date, count(*) AS delivered, count(*) FILTER (us < 0) AS clock_errors,
           list(us ORDER BY us) FILTER (us >= 0) AS ranked
    FROM latencies
    GROUP BY posting_date
)
SELECT posting_date, delivered, clock_errors,
       ranked[(50 * len(ranked) + 99) // 100] AS p50_us,
       ranked[(95 * len(ranked) + 99) // 100] AS p95_us,
       ranked[(99 * len(ranked) + 99) // 100] AS p99_us,
       ranked[-1] AS max_us
FROM days
