-- Terms that the jobs' expected results share.
WITH RECURSIVE
url_paths AS (
    SELECT *,
           regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS path
    FROM postings
),
-- Postings with their key, own level and request id.
keyed AS (
    SELECT * EXCLUDE (seniority, path),
           coalesce(company, 'null') || '_' || coalesce(title, 'null') AS cache_key,
           coalesce(seniority, 0) AS own,
           CASE WHEN regexp_matches(url, '[\p{Z}\p{Cc}"<>\\^`{|}]|#.*#')
                  OR contains(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
                  OR regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*:([^/]|$)')
                  OR regexp_matches(path, '[\[\]]|^(/|%2[Ff])+$') THEN NULL
                ELSE regexp_extract(url_decode(replace(path, '+', '%2B')), '([^/]+)/*$', 1)
           END AS request_id,
           company IS NOT NULL AND title IS NOT NULL AND request_id IS NOT NULL AS askable
    FROM url_paths
),
-- The log's keyed rows, once each. The level is null for a delete.
log_rows AS (
    SELECT DISTINCT *,
           CASE WHEN posting IS NOT NULL THEN coalesce(posting.seniority, 0) END AS level
    FROM cache_log
    WHERE cache_key IS NOT NULL
),
last_log_rows AS (
    SELECT * FROM log_rows QUALIFY seq = max(seq) OVER (PARTITION BY cache_key)
),
current_cache AS (
    SELECT * FROM last_log_rows WHERE level IS NOT NULL
),
-- Postings after a probe of the current cache, and after one of the snapshot.
probed AS (
    SELECT keyed.*, entry.level AS cached, coalesce(entry.level, own) AS level
    FROM keyed LEFT JOIN current_cache entry USING (cache_key)
),
snapshot_probed AS (
    SELECT keyed.*, entry.seniority AS cached, coalesce(entry.seniority, own) AS level
    FROM keyed LEFT JOIN cache_snapshot entry USING (cache_key)
),
-- Postings with the log row that was in force when they arrived.
arrival_probed AS (
    SELECT keyed.*, entry.seq AS entry_seq, entry.level AS cached,
           coalesce(entry.level, own) AS level
    FROM keyed
    ASOF LEFT JOIN log_rows entry ON keyed.cache_key = entry.cache_key AND keyed.seq > entry.seq
),
-- What the key-length stand-in says for each key.
stand_in AS (
    SELECT DISTINCT cache_key,
           if(length(cache_key) % 13 = 0, 0, 1 + length(cache_key) % 7)::INTEGER AS answer
    FROM keyed
),
-- Postings after a run against the current cache.
enriched AS (
    SELECT * EXCLUDE (level),
           if(seq >= asker, answer, level) AS level,
           CASE WHEN seq = asker THEN 'lookup'
                WHEN seq > asker OR cached IS NOT NULL THEN 'hit'
                ELSE 'passthrough' END AS outcome
    FROM (
        SELECT *, min(seq) FILTER (askable AND level = 0) OVER (PARTITION BY cache_key) AS asker
        FROM probed JOIN stand_in USING (cache_key)
    )
),
first_requests AS (
    SELECT * FROM keyed JOIN stand_in USING (cache_key)
    WHERE askable
    QUALIFY seq = min(seq) OVER (PARTITION BY cache_key)
),
uncached_requests AS (
    SELECT * FROM first_requests
    WHERE cache_key NOT IN (SELECT cache_key FROM current_cache WHERE level <> 0)
),
distinct_calls AS (
    SELECT DISTINCT * FROM service_calls
),
-- One row per logged request.
logged_requests AS (
    SELECT *,
           coalesce(request.company, 'null') || '_' || coalesce(request.title, 'null') AS cache_key,
           CASE WHEN status <> 'OK' THEN NULL
                WHEN len(requests) = 1 THEN responses[1]
                ELSE list_filter(responses, lambda r: r.uuid = request.uuid)[1] END AS response,
           coalesce(struct_extract(response, 'seniority'), 0) AS answer
    FROM (
        SELECT *, unnest(requests) AS request, generate_subscripts(requests, 1)::INTEGER AS request_no
        FROM distinct_calls
    )
)
