WITH folded AS (
    SELECT cache_key,
           list_transform(
               [company, title],
               lambda text: trim(regexp_replace(lower(nfc_normalize(text)), '[\p{Z}\t-\r\x85]+', ' ', 'g'))
           ) AS parts
    FROM keyed
    WHERE company IS NOT NULL AND title IS NOT NULL AND own = 0
),
policies AS (
    SELECT 'no_cache' AS policy, count(*) AS requests FROM folded
    UNION ALL SELECT 'exact', count(DISTINCT cache_key) FROM folded
    UNION ALL SELECT 'folded', count(DISTINCT parts[1] || '_' || parts[2]) FROM folded
    UNION ALL SELECT 'title_only', count(DISTINCT parts[2]) FROM folded
)
SELECT *, (max(requests) OVER () - requests) / nullif(max(requests) OVER (), 0) AS saved_share
FROM policies
