SELECT arrived.seq, cache_key, cached AS old_seniority, entry.level AS new_seniority,
       entry.seq AS entry_seq
FROM arrival_probed arrived JOIN current_cache entry USING (cache_key)
WHERE cached <> 0 AND entry.level <> 0 AND cached <> entry.level
