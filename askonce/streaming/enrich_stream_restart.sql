SELECT seq, cache_key,
       if(seq >= min(seq) FILTER (askable AND level = 0) OVER (PARTITION BY cache_key), answer, level)
           AS seniority
FROM snapshot_probed JOIN stand_in USING (cache_key)
QUALIFY seniority <> 0
