SELECT seq, produced_at, cache_key
FROM keyed
WHERE NOT EXISTS (
    SELECT 1 FROM output_receipts
    WHERE posting_seq = seq
      AND status = 'ok'
      AND abs(epoch_us(acked_at) - epoch_us(produced_at)) <= 60000000
)
